"""Join a large table to a smaller set of keys while avoiding a full shuffle and skew from hot keys."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenura.functions import rows as row_functions
from tenura.functions.rows import count_copies, join_null_safe
from tenura.sources.scratch import prepare_lookup_table, materialize


@dataclass(frozen=True)
class KeySet:
    """A set of ``size`` distinct keys over fixed-width columns, compared with null-safe equality.

    Small sets are broadcast. For larger sets, a Bloom filter of up to ``MAX_BROADCAST_ROWS`` words is broadcast
    instead, and only rows that pass it are shuffled for the exact join. The filter's false positive rate rises as it
    fills, but it has no false negatives.
    """

    keys: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, columns: Sequence[str]) -> Self:
        """Build a key set from the distinct values of ``columns`` in ``df``."""
        keys = materialize(df.select(*columns).distinct())
        return cls(keys, keys.count())

    def select(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set (semi join)."""
        return self._join(self._divide(df)[0], "semi")

    def reject(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join)."""
        candidates, unmatched = self._divide(df)
        return self._join(candidates, "anti").union(unmatched)

    def count_in(self, df: DataFrame) -> DataFrame:
        """Count the rows of ``df`` per matching key, as ``copies``. Rows are pre-filtered by key before counting."""
        columns = self.keys.columns
        if self.size <= row_functions.MAX_BROADCAST_ROWS:
            return count_copies(self.select(df), columns)
        return join_null_safe(
            count_copies(self._divide(df)[0], columns),
            self.keys.hint("merge"),
            columns,
            "semi",
        )

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return join_lookup(df, self.keys, self.size, self.keys.columns, how)

    def _divide(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches."""
        num_words = row_functions.MAX_BROADCAST_ROWS
        if self.size <= num_words:
            return df, df.limit(0)
        key_hash = f"xxhash64({', '.join(self.keys.columns)})"
        word_index = f"pmod({key_hash}, {num_words}) AS filter_word"
        mask = " | ".join(
            f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
            for shift in (46, 52, 58)
        )
        bloom_filter = self.keys.groupBy(F.expr(word_index)).agg(
            F.expr(f"bit_or({mask}) AS filter_bits")
        )
        probed = df.selectExpr("*", word_index).join(
            F.broadcast(bloom_filter), "filter_word", "left"
        )
        might_match = F.expr(f"(({mask}) & ~coalesce(filter_bits, 0)) = 0")
        return probed.where(might_match).select(*df.columns), probed.where(
            ~might_match
        ).select(*df.columns)


def filter_by_batch_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key appears in ``batch``."""
    return KeySet.of(batch, keys).select(stored)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    lookup_size: int,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a narrow lookup table of ``lookup_size`` rows with unique keys, using null-safe equality.

    A lookup too large to broadcast falls back to a salted sort-merge join. Rows are counted per key first, then each
    hot key is spread across tasks by a hash of its rows' columns, and its lookup row is replicated for each salt.
    """
    limit = row_functions.MAX_BROADCAST_ROWS
    if lookup_size <= limit:
        return join_null_safe(df, F.broadcast(lookup), keys, how)
    hot_keys = prepare_lookup_table(
        df.groupBy(*keys)
        .agg(F.expr(f"ceil(count(*) / {limit}) AS salts"))
        .where("salts > 1")
    )
    hashable_cols = (name for name, dtype in df.dtypes if "map<" not in dtype)
    left, right = (
        join_null_safe(side, hot_keys, keys, "left").fillna(1, ["salts"])
        for side in (df, lookup)
    )
    left = left.withColumn("salt", F.pmod(F.xxhash64(*hashable_cols), "salts")).drop(
        "salts"
    )
    right = right.withColumn("salt", F.explode(F.expr("sequence(0, salts - 1)"))).drop(
        "salts"
    )
    return join_null_safe(left, right.hint("merge"), [*keys, "salt"], how).drop("salt")
