"""Upsert resent rows into a table, keeping the latest valid version per key. Nothing is deleted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    isnull,
    lit,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from orderloom.operators.cleaning import select_valid_rows
from orderloom.operators.dedup import keep_latest
from orderloom.operators.narrowing import prefilter_by_ids, split_by_candidate_ids
from orderloom.operators.skew import find_hot_keys, salted_join
from orderloom.sources.folders import materialize
from orderloom.tables import ROW_POS, Table

MAX_BROADCAST_BYTES = 64 << 20
CELL_BYTES = 16


def newest_versions(
    resent_df: DataFrame, table: Table, orders: DataFrame | None = None
) -> DataFrame:
    """Return the latest valid version of each key in the raw records.

    The result is materialized because a merge reads it several times. If distinct `orders` are
    given, orphan rows are rejected before deduplication, so they cannot supersede an older version.
    """
    valid_df = select_valid_rows(resent_df, table, ROW_POS)
    if orders is not None:
        hot_keys = find_hot_keys(resent_df, ["order_id"])
        valid_df = salted_join(
            valid_df,
            orders.select("order_id"),
            ["order_id"],
            ROW_POS,
            "left_semi",
            hot_keys,
        )
    return materialize(
        keep_latest(valid_df, table.key).select(table.columns), "newest-versions"
    )


def merge(stored_df: DataFrame, incoming_df: DataFrame, table: Table) -> DataFrame:
    """Return every row of the merged table, with its `action` and its `previous` non-key values.

    The action is `inserted`, `updated`, `unchanged` (resent as stored) or `untouched` (not resent).
    Keys are unique on both sides, so the join cannot be skewed. A small incoming batch is broadcast
    and joined in a single full scan of the stored table, and inserts are detected from the stored
    keys alone. For a larger batch, only the id hashes are broadcast, or nothing if there are too many.
    """
    row_bytes = octet_length(concat_ws("", *table.columns)) + CELL_BYTES * len(
        table.columns
    )
    [(row_count, total_bytes)] = incoming_df.agg(
        count("*"), zeroifnull(F.sum(row_bytes))
    ).collect()
    candidate_df, unmatched_df = split_by_candidate_ids(
        stored_df, incoming_df, table.key[0], row_count
    )
    if total_bytes > MAX_BROADCAST_BYTES:
        untouched_df = unmatched_df.select(
            *table.columns, lit("untouched"), _non_key_struct(table)
        )
        return _join_versions(candidate_df, incoming_df, table, "full").union(
            untouched_df
        )
    new_df = incoming_df.join(candidate_df, list(table.key), "left_anti")
    inserted_df = new_df.select(*table.columns, lit("inserted"), lit(None))
    return _join_versions(stored_df, broadcast(incoming_df), table, "left").union(
        inserted_df
    )


def get_changed_rows(
    stored_df: DataFrame, incoming_df: DataFrame, table: Table
) -> DataFrame:
    """Return only the `inserted` and `updated` rows of `merge`."""
    candidate_df = prefilter_by_ids(
        stored_df, incoming_df, table.key[0], incoming_df.count()
    )
    return _join_versions(candidate_df, incoming_df, table, "right").filter(
        "action != 'unchanged'"
    )


def _join_versions(
    stored_df: DataFrame, incoming_df: DataFrame, table: Table, how: str
) -> DataFrame:
    action = (
        when(isnull("resent"), "untouched")
        .when(isnull("previous"), "inserted")
        .when(col("resent") == col("previous"), "unchanged")
        .otherwise("updated")
    )
    return (
        stored_df.select(*table.key, _non_key_struct(table).alias("previous"))
        .join(
            incoming_df.select(*table.key, _non_key_struct(table).alias("resent")),
            list(table.key),
            how,
        )
        .withColumns({"action": action, "merged": coalesce("resent", "previous")})
        .select("*", "merged.*")
        .select(*table.columns, "action", "previous")
    )


def _non_key_struct(table: Table) -> Column:
    """Pack the non-key columns into a struct, which makes their comparison null-safe."""
    return struct(*(name for name in table.columns if name not in table.key))
