"""Bloom-filtered semi and anti joins that avoid shuffling all of a large table.

The keys are aggregated into a size-bounded Bloom filter, which is broadcast. Only rows that pass the filter reach
the exact join. Exceeding the filter's capacity only raises its false positive rate.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from tripleloom.sources.scratch import MaterializedTable, save

_KEYS_PER_WORD = 4
# Caps the broadcast size at this many rows of two integers.
_MAX_WORDS = 2**20


def _word_no(key_hash: Column, n_words: int) -> Column:
    return shiftrightunsigned(key_hash, 18) % n_words


def _bloom_mask(key_hash: Column) -> Column:
    """Set three bits of a 64-bit word, using the part of the hash that is not used for the word index."""
    positions = [
        shiftrightunsigned(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (0, 6, 12)
    ]
    first, second, third = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return first.bitwiseOR(second).bitwiseOR(third)


@dataclass(frozen=True)
class Sieve:
    """A key set backed by a Bloom filter. Matching is null-safe and uses columns of the same names and types.

    When used as a context manager, it releases the filter's scratch table on exit.
    """

    _keys: DataFrame
    _words: MaterializedTable
    _n_words: int

    @classmethod
    def of(cls, keys: DataFrame) -> "Sieve":
        """Build the filter from a materialized table of key columns, which may contain duplicates."""
        n_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        key_hash = xxhash64(*keys.columns)
        words = keys.groupBy(_word_no(key_hash, n_words)).agg(
            bit_or(_bloom_mask(key_hash))
        )
        return cls(keys, save(words.toDF("_word_no", "_word")), n_words)

    def __enter__(self) -> "Sieve":
        return self

    def __exit__(self, *_) -> None:
        self._words.discard()

    def flag(self, df: DataFrame) -> DataFrame:
        """Probe the Bloom filter and return (row, key, possible), with each input row as a struct.

        ``possible`` is false only if the key is definitely not in the set.
        """
        key_cols = self._keys.columns
        key_hash = col("_key_hash")
        might_match = (
            col("_word")
            .bitwiseAND(_bloom_mask(key_hash))
            .eqNullSafe(_bloom_mask(key_hash))
        )
        # Hash once per row before the join; a filter would recompute the hash for every bit.
        return (
            df.withColumn("_key_hash", xxhash64(*key_cols))
            .join(
                broadcast(self._words.rows),
                _word_no(key_hash, self._n_words) == col("_word_no"),
                "left",
            )
            .select(
                struct(df.columns).alias("row"),
                struct(key_cols).alias("key"),
                might_match.alias("possible"),
            )
        )

    def _check(self, flagged: DataFrame, how: str) -> DataFrame:
        return flagged.where("possible").join(
            self._keys.select(struct("*").alias("key")), "key", how
        )

    def narrow(self, df: DataFrame) -> DataFrame:
        """Prefilter rows for a join without a shuffle, keeping all matches and some false positives."""
        return self.flag(df).where("possible").select("row.*")

    def pick(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._check(self.flag(df), "left_semi").select("row.*")

    def drop_in_parts(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the ``drop`` result in two parts: unshuffled definite misses and the few shuffled false positives."""
        flagged = self.flag(df)
        return flagged.where("NOT possible").select("row.*"), self._check(
            flagged, "left_anti"
        ).select("row.*")

    def drop(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        unshuffled, shuffled = self.drop_in_parts(df)
        return unshuffled.union(shuffled)
