"""Settings shared by the predefined queries and the corpus pipeline."""

from pyspark.sql import DataFrame

from tripleloom.llm.mixing import MixtureTarget, vocabulary_topic, word_count
from tripleloom.llm.texts import text_or_empty

EOS_TOKEN_ID = 1

# Large sources are downweighted the most, and rare languages and topics are slightly upweighted. With a 50% token
# budget, these targets can be met without repeating any document.
MIX_TARGETS = (
    MixtureTarget("source", exponent=0.5),
    MixtureTarget("lang", exponent=0.7),
    MixtureTarget("topic", exponent=0.7),
)
BUDGET_SHARE = 0.5


def with_mixing_columns(docs: DataFrame) -> DataFrame:
    """Derive ``topic`` and ``n_tokens`` from the text, replacing those columns if present."""
    return docs.withColumns(
        {
            "topic": vocabulary_topic(text_or_empty()),
            "n_tokens": word_count(text_or_empty()),
        }
    )
