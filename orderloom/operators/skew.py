"""Skew-resistant joins for data in which one order, customer or null id has many of the rows.

Adaptive query execution splits a skewed join only in some plan shapes and above a size threshold.
So the hottest keys are detected with a sketch and salted; all other keys are joined as usual.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, expr, isnotnull, lit, pmod, sequence

from orderloom.session import coalesce_for_sketch

SLICE_ROWS_SETTING = "spark.orderloom.hotKey.sliceRows"
DEFAULT_SLICE_ROWS = 2_000
MAX_SLICES = 20_000
MAX_HOT_KEYS = 100
SKETCH_COUNTERS = 3_000


@dataclass(frozen=True)
class HotKeys:
    """The number of slices (salt buckets) for each hot key, indexed by the hash of the key."""

    key: tuple[str, ...]
    slices_by_hash: dict[int, int]

    @classmethod
    def from_sketch(
        cls, spark: SparkSession, key: Sequence[str], sketch: Row
    ) -> HotKeys:
        """Select the keys in a `key_sketch` that have more rows than one task should process."""
        total_rows, top_keys = sketch
        min_slice_rows = int(
            spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        slice_rows = max(min_slice_rows, total_rows / MAX_SLICES)
        return cls(
            tuple(key),
            {
                key_hash: ceil(n / slice_rows)
                for key_hash, n in top_keys
                if n > slice_rows
            },
        )

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    def slices(self) -> Column:
        """Return the number of slices for a row's key, which is 1 unless the key is hot.

        The keys are looked up in a set and a map. One branch per key would make the generated code
        too long for the JVM to compile, and slow down every row of the join.
        """
        if not self:
            return lit(1)
        hash_expr = _key_hash(self.key)
        hot_hashes = ", ".join(f"{h}L" for h in self.slices_by_hash)
        map_entries = ", ".join(f"{h}L, {n}" for h, n in self.slices_by_hash.items())
        return expr(
            f"IF({hash_expr} IN ({hot_hashes}), map({map_entries})[{hash_expr}], 1)"
        )


def key_sketch(key: Sequence[str]) -> Column:
    """Build a fixed-size aggregate of the row count and the top key hashes with their counts."""
    top_k_expr = f"approx_top_k({_key_hash(key)}, {MAX_HOT_KEYS}, {SKETCH_COUNTERS})"
    return expr(f"struct(count(*), {top_k_expr})")


def find_hot_keys(df: DataFrame, key: Sequence[str]) -> HotKeys:
    """Detect hot keys in one scan of the key columns. They affect task balance, never results."""
    [(sketch,)] = coalesce_for_sketch(df).agg(key_sketch(key)).collect()
    return HotKeys.from_sketch(df.sparkSession, key, sketch)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    salt_by: str | Column,
    how: str = "left",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with at most one row per key, salting hot keys across many tasks.

    `salt_by` must vary among the rows of a key. The salt is its hash rather than a random number,
    so a retried task partitions its rows the same way. Pass `hot` when `df` is expensive to compute
    and a cheaper DataFrame has the same hot keys.
    """
    if df.select(*key).dtypes != lookup_df.select(*key).dtypes:
        raise TypeError(
            f"{key} must have the same types on both sides, or their hashes differ"
        )
    hot = find_hot_keys(df, key) if hot is None else hot
    if not hot:
        return df.join(lookup_df, list(key), how)
    salted_df = df.withColumn("_salt", pmod(F.hash(salt_by), hot.slices()))
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), hot.slices() - 1))
    )
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def flag_matches(
    df: DataFrame,
    keys_df: DataFrame,
    flag_col: str,
    salt_by: str | Column,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add a boolean column indicating whether a row's key is among the distinct keys in `keys_df`."""
    joined_df = salted_join(
        df, keys_df.withColumn(flag_col, lit(True)), keys_df.columns, salt_by, hot=hot
    )
    return joined_df.withColumn(flag_col, isnotnull(flag_col))


def _key_hash(key: Sequence[str]) -> str:
    return f"xxhash64({', '.join(key)})"
