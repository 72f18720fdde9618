"""Salted many-to-one joins for skewed data, where a few hot keys account for many of the rows."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

# A key above this row threshold is split into at least _MIN_SALTS salt buckets, each within the threshold.
HOT_KEY_ROWS = 1_000_000
_MIN_SALTS = 256

# Maximum number of keys to salt. Any key beyond this limit has under 0.1% of the rows and is joined unsalted.
_MAX_HOT_KEYS = 1000


@dataclass(frozen=True)
class HotKeys:
    """Join key values with too many rows for one task, and the number of salt buckets for each."""

    values: tuple = ()
    salts: int = _MIN_SALTS

    @classmethod
    def find(cls, df: DataFrame, key: str, row_count: int) -> HotKeys:
        """Detect hot keys by counting rows per key, skipping the scan if ``row_count`` is too low for any to be hot."""
        return (
            cls.among(df.groupBy(key).count(), key, "count")
            if row_count > HOT_KEY_ROWS
            else cls()
        )

    @classmethod
    def among(cls, counts_df: DataFrame, key: str, count: str) -> HotKeys:
        """Detect hot keys from precomputed per-key row counts."""
        hot_df = (
            counts_df.filter(col(count) > HOT_KEY_ROWS)
            .orderBy(desc(count))
            .limit(_MAX_HOT_KEYS)
        )
        rows = hot_df.select(key, count).collect()
        return cls(
            tuple(value for value, _ in rows),
            max([_MIN_SALTS, *(n // HOT_KEY_ROWS + 1 for _, n in rows)]),
        )

    def join(
        self, df: DataFrame, dim: DataFrame, key: str, how: str = "inner"
    ) -> DataFrame:
        """Inner or left join ``df`` to the dimension table ``dim``, salting hot keys and replicating their matches.

        No broadcast hint is set: Spark broadcasts ``dim`` if it is within the threshold and shuffles otherwise.
        """
        keys = self.join_keys(key)
        return (
            self.salted(df, key)
            .join(self.repeated(dim, key), keys, how)
            .drop(*keys[1:])
        )

    def join_keys(self, key: str) -> list[str]:
        """Return the join keys for the outputs of ``salted`` and ``repeated``."""
        return [key, "salt"] if self.values else [key]

    def salted(self, df: DataFrame, key: str) -> DataFrame:
        """Distribute each hot key's rows across its salt buckets."""
        return (
            df.withColumn("salt", pmod(F.hash(*df.columns), self._salts(key)))
            if self.values
            else df
        )

    def repeated(self, dim: DataFrame, key: str) -> DataFrame:
        """Replicate each hot key's dimension row once per salt bucket."""
        return (
            dim.withColumn("salt", explode(sequence(lit(0), self._salts(key) - 1)))
            if self.values
            else dim
        )

    def _salts(self, key: str) -> Column:
        return when(col(key).isin(*self.values), self.salts).otherwise(1)
