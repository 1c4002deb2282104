"""Turning documents into token ids with a tokenizer file of the ``tokenizers`` library."""

import codecs
import json
import os
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from pathlib import Path

from tokenizers import Tokenizer

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# The steps ahead of the merges in tokenizers that fold case, drop white space and mark the ends of words.
_WORD_NORMALIZER = {
    "type": "Sequence",
    "normalizers": [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
    ],
}
_WORD_PRE_TOKENIZER = {
    "type": "Sequence",
    "pretokenizers": [
        {
            "type": "Split",
            "pattern": {
                "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
            },
            "behavior": "Removed",
            "invert": True,
        },
        {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "trim_offsets": True,
            "use_regex": False,
        },
    ],
}

# Byte-level vocabularies spell the bytes that are no visible Latin-1 character as the characters from 256 on.
_NON_PRINTABLE_BYTES = [*range(33), *range(127, 161), 173]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)

# For visible ASCII and the cased letters of Latin-1, the steps above come down to lowering a word and cutting it so.
_LATIN1_WORD_RE = re.compile("[!-~À-ÖØ-öø-ÿ]+")
_LATIN1_PRETOKEN_RE = re.compile(
    "'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^a-zß-öø-ÿ0-9]+"
)

_MAX_CACHED_WORDS = 1_000_000
_MAX_CACHED_WORD_BYTES = 48


class _WordCache(dict):
    """The packed ids of each word, given with A to Z lowered, for tokenizers that work word by word."""

    def __init__(self, tokenizer: Tokenizer, typecode: str):
        self._tokenizer = tokenizer
        self._merge = tokenizer.model.tokenize
        self._typecode = typecode

    def _encode(self, word: bytes) -> bytes:
        """The tokenizer's own steps cost ten times as much as its merges, so plain words go straight to those."""
        if not word.isalpha():
            text = word.decode(errors="replace")
            if not _LATIN1_WORD_RE.fullmatch(text):
                return array(
                    self._typecode,
                    self._tokenizer.encode(text, add_special_tokens=False).ids,
                ).tobytes()
            if (parts := _LATIN1_PRETOKEN_RE.findall(text.lower())) != [text]:
                return b"".join([self[part.encode()] for part in parts])
        spelled, _ = codecs.charmap_decode(word, "strict", _BYTE_TO_UNICODE)
        return array(
            self._typecode, [token.id for token in self._merge(spelled)]
        ).tobytes()

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= _MAX_CACHED_WORDS:
            self.clear()
        ids = self._encode(word)
        if len(word) <= _MAX_CACHED_WORD_BYTES:
            self[word] = ids
        return ids


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's definition, which travels with the tasks, and the id that ends each document."""

    definition: str
    end_id: int
    size: int
    works_by_word: bool

    @classmethod
    def load(cls, end_id: int, path: str | None = None) -> "Vocabulary":
        """From a tokenizer file; by default ``DEFAULT_VOCABULARY`` in the folder that ``TOKENIZER_DIR`` names."""
        definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        parts = json.loads(definition)
        steps_fit = (parts["normalizer"], parts["pre_tokenizer"]) == (
            _WORD_NORMALIZER,
            _WORD_PRE_TOKENIZER,
        )
        size = max(*Tokenizer.from_str(definition).get_vocab().values(), end_id) + 1
        return cls(
            definition,
            end_id,
            size,
            steps_fit and all(added["special"] for added in parts["added_tokens"]),
        )

    def encoder(self, id_bytes: int) -> Callable[[bytes], bytes]:
        """A function from a whole UTF-8 text to its ids and ``end_id``, as unsigned little-endian integers.

        No special token is added, and the name of one inside a text is ordinary text. Where the tokenizer allows,
        each distinct word is encoded only once; the ids are the same either way.
        """
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_truncation()
        tokenizer.no_padding()
        typecode = {2: "H", 4: "I"}[id_bytes]
        end = array(typecode, [self.end_id]).tobytes()
        if self.works_by_word:
            ids_of = _WordCache(tokenizer, typecode).__getitem__
            return lambda text: b"".join(map(ids_of, text.lower().split())) + end

        def encode(text: bytes) -> bytes:
            ids = tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
            return array(typecode, ids).tobytes() + end

        return encode
