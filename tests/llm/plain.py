"""Reference implementations of the corpus operators in pure Python."""

import functools
import itertools
import os
import re
from collections import Counter, defaultdict
from pathlib import Path

from tokenizers import Tokenizer


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text, width):
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return (
        {
            tuple(words[start : start + width])
            for start in range(max(1, len(words) - width + 1))
        }
        if words
        else set()
    )


def near_duplicate_groups(rows, width, threshold_percent=80):
    doc_shingles = [(row[0], shingles(row[1], width)) for row in rows]
    component = {doc_id: doc_id for doc_id, _ in doc_shingles}
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    for (left_id, left), (right_id, right) in itertools.combinations(candidates, 2):
        if component[left_id] != component[right_id] and 2 * min(
            len(left), len(right)
        ) >= max(len(left), len(right)):
            n_shared = len(left & right)
            if 100 * n_shared >= threshold_percent * (
                len(left) + len(right) - n_shared
            ):
                low, high = sorted((component[left_id], component[right_id]))
                component = {
                    doc_id: low if label == high else label
                    for doc_id, label in component.items()
                }
    return [
        (doc_id, len(shingle_set), component[doc_id], component[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


def exact_duplicate_groups(rows):
    """Group rows by text and return (doc_id, keep_id, group_size, kept) for each row."""
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    keep_ids = {
        text: max(ids, key=lambda doc_id: (doc_id is not None, doc_id))
        for text, ids in ids_by_text.items()
    }
    return [
        (doc_id, keep_ids[text], len(ids), doc_id == keep_ids[text])
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]


def base_quality_counts(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed) for a text."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigram_counts = Counter(
        tuple(words[start : start + 3]) for start in range(len(words) - 2)
    )
    n_repeated = sum(
        any(
            trigram_counts[tuple(words[start : start + 3])] > 1
            for start in range(max(0, pos - 2), pos + 1)
        )
        for pos in range(len(words))
    )
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeated,
        len(words) < 50 or 2 * n_repeated > len(words),
    )


def find_known_secrets(text):
    patterns = [
        (
            "assign",
            r"""(?ia)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
            6,
        ),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, min_length in patterns
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def vocabulary_path(name="word_bpe_49k.json"):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@functools.cache
def _tokenizer(name):
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


@functools.cache
def token_ids(text, name="word_bpe_49k.json"):
    return [*_tokenizer(name).encode(text or "", add_special_tokens=False).ids, 1]
