"""Prepare text corpora for language model training: cleaning, deduplication, mixing, packing and storage.

Operators take a DataFrame of documents with their required columns, usually ``doc_id`` and ``text``, and ignore all
other columns. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value, so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
