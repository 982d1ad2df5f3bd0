"""Deduplicate rows by key, choosing one row by its position. Null keys compare as equal.

`dropDuplicates` would keep an arbitrary row. These functions use aggregations, so each task reduces
a key to one row before the shuffle, and even a key with a third of the input causes no skew.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by, min_by, struct

from orderloom.tables import ROW_POS


def keep_first(df: DataFrame, key: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Return the row with the lowest `row_pos` per key, plus any aggregates over the key's rows."""
    return _deduplicate_by(min_by, df, key, agg_exprs)


def keep_latest(df: DataFrame, key: Sequence[str], *agg_exprs: Column) -> DataFrame:
    """Return the row with the highest `row_pos` per key, plus any aggregates over the key's rows."""
    return _deduplicate_by(max_by, df, key, agg_exprs)


def count_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return each key with its row count (`copies`) and its `first_row_pos`."""
    return df.groupBy(*key).agg(
        count("*").alias("copies"), F.min(ROW_POS).alias("first_row_pos")
    )


def _deduplicate_by(
    select_fn: Callable[[Column, str], Column],
    df: DataFrame,
    key: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    non_key_struct = struct(*(name for name in df.columns if name not in key))
    deduped_df = df.groupBy(*key).agg(
        select_fn(non_key_struct, ROW_POS).alias("_kept"), *agg_exprs
    )
    agg_cols = deduped_df.columns[len(key) + 1 :]
    return deduped_df.select("*", "_kept.*").select(*df.columns, *agg_cols)
