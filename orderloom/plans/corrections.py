"""Apply corrections from a resent export, which the append-only load would reject."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnotnull, lit, struct

from orderloom.operators.cleaning import select_valid_rows
from orderloom.operators.dedup import keep_latest
from orderloom.operators.integrity import get_known_order_ids
from orderloom.operators.merge import get_changed_rows, merge, newest_versions
from orderloom.operators.running import (
    max_preceding,
    min_following,
    sum_preceding,
    with_hot_key_blocks,
    with_running_aggregates,
)
from orderloom.operators.skew import find_hot_keys
from orderloom.session import run_concurrently, union_all
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize, create_scratch_folder
from orderloom.sources.monthly_folders import MONTH_COLUMN, MonthPartitionedOrders
from orderloom.sources.parquet_table import ParquetTable
from orderloom.sources.store import ParquetStore
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, ROW_POS, TABLES, Table

COUNTED_COLUMNS = {
    ORDERS: "order_status",
    PAYMENTS: "payment_type",
    REVIEWS: "review_score",
}
SUMMARY_SCHEMA = "column_name string, value string, row_count bigint"
MIN_ROW_POS = -(2**63)


def upsert(
    store: ParquetStore,
    table: Table,
    resent: DataFrame,
    batch: str,
    *extra_columns: Column,
) -> DataFrame:
    """Atomically upsert raw records into a table and read the result back.

    Invalid records and records whose order is not stored are rejected. Each row includes its
    `action` and any `extra_columns`, which may reference the `previous` values; see `merge`.
    """
    target = store.table(table)
    orders = store.read(table.parent) if table.parent else None
    merged = merge(target.read(), newest_versions(resent, table, orders), table)
    merged = merged.select(*table.columns, "action", *extra_columns)
    target.replace(merged, batch)
    return target.read_batches([batch], merged.drop(*table.columns).schema.toDDL())


def append_new_orders(store: ParquetStore, resent: DataFrame, batch: str) -> None:
    """Append resent orders that are not yet stored, so that their child rows can be loaded."""
    latest = keep_latest(select_valid_rows(resent, ORDERS, ROW_POS), ORDERS.key).drop(
        ROW_POS
    )
    store.table(ORDERS).append(
        latest.join(store.read(ORDERS), "order_id", "left_anti"), batch
    )


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest valid version of each resent order into the orders table."""
    data = Dataset(spark, data_dir)
    return upsert(data.clone_store(), ORDERS, data.resent(ORDERS), "resent")


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert corrected and late-arriving payments, rejecting orphans and adding `value_change`."""
    change = expr(
        "CAST(payment_value - nvl(previous.payment_value, 0) AS decimal(11,2))"
    )
    return _upsert_children(
        Dataset(spark, data_dir), PAYMENTS, change.alias("value_change")
    )


def upsert_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert edited and late-arriving reviews into the reviews table, rejecting orphans."""
    return _upsert_children(Dataset(spark, data_dir), REVIEWS)


def _upsert_children(data: Dataset, table: Table, *extra_columns: Column) -> DataFrame:
    store = data.clone_store()
    append_new_orders(store, data.resent(ORDERS), "resent")
    return upsert(store, table, data.resent(table), "resent", *extra_columns)


def order_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field-level changes that merging the resent orders would make to stored orders."""
    data = Dataset(spark, data_dir)
    changed = get_changed_rows(
        data.stored(ORDERS), newest_versions(data.resent(ORDERS), ORDERS), ORDERS
    )
    non_key_columns = [name for name in ORDERS.columns if name not in ORDERS.key]
    stack_args = ", ".join(
        f"'{name}', string(previous.{name}), string({name})" for name in non_key_columns
    )
    unpivot_expr = f"stack({len(non_key_columns)}, {stack_args}) AS (column_name, old_value, new_value)"
    fields = changed.filter(isnotnull("previous")).selectExpr("order_id", unpivot_expr)
    return fields.filter("old_value IS DISTINCT FROM new_value")


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each order's status history (SCD Type 2) from its stored row and resent versions.

    A period runs from its starting `row_pos` (null for the stored row) to that of the next period.
    """
    data = Dataset(spark, data_dir)
    return materialize(
        build_status_periods(data.stored(ORDERS), data.resent(ORDERS)), "status-history"
    )


def build_status_periods(stored: DataFrame, resent: DataFrame) -> DataFrame:
    """Number each order's runs of the same status, splitting hot keys into blocks to limit skew."""
    versions = select_valid_rows(resent, ORDERS, ROW_POS).select(
        "order_id", "order_status", ROW_POS
    )
    history = versions.union(stored.select("order_id", "order_status", lit(None)))
    history = history.withColumn("seen_at", coalesce(ROW_POS, lit(MIN_ROW_POS)))
    history = with_hot_key_blocks(history, find_hot_keys(resent, ORDERS.key), "seen_at")
    last_seen = max_preceding(struct("seen_at", "order_status"))
    period_starts = with_running_aggregates(
        history, ORDERS.key, "seen_at", last_seen=last_seen
    ).filter("last_seen.order_status IS DISTINCT FROM order_status")
    periods = with_running_aggregates(
        period_starts,
        ORDERS.key,
        "seen_at",
        earlier_periods=sum_preceding(lit(1)),
        to_row_pos=min_following(col(ROW_POS)),
    )
    return periods.selectExpr(
        "order_id",
        "int(earlier_periods + 1) AS version",
        "order_status",
        f"{ROW_POS} AS from_row_pos",
        "to_row_pos",
        "to_row_pos IS NULL AS is_current",
    )


def reports_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the reports' summary counts, then update them incrementally from the changed rows."""
    data = Dataset(spark, data_dir)
    summary = ParquetTable(
        create_scratch_folder(spark, "report-counts"), SUMMARY_SCHEMA
    )
    save_counts(summary, {table: data.stored(table) for table in TABLES}, "stored")
    before = summary.read().withColumnRenamed("row_count", "count_before")

    order_ids = get_known_order_ids(
        data.stored(ORDERS), select_valid_rows(data.resent(ORDERS), ORDERS)
    )

    def get_table_changes(table: Table) -> DataFrame:
        incoming = newest_versions(
            data.resent(table), table, order_ids if table.parent else None
        )
        return get_changed_rows(data.stored(table), incoming, table)

    update_counts(summary, run_concurrently(spark, get_table_changes, TABLES), "resent")
    after = summary.read().withColumnRenamed("row_count", "count_after")
    return before.join(after, ["column_name", "value"], "full").fillna(0)


def save_counts(
    summary: ParquetTable, tables: Mapping[Table, DataFrame], batch: str
) -> None:
    """Overwrite the summary with full-table row counts by status, payment type and score."""
    entries = (
        tables[table].selectExpr(
            f"'{name}' column_name", f"string({name}) value", "1L row_count"
        )
        for table, name in COUNTED_COLUMNS.items()
    )
    summary.replace(_sum_row_counts(*entries), batch)


def update_counts(
    summary: ParquetTable, changed_rows: Mapping[Table, DataFrame], batch: str
) -> None:
    """Apply the output of `get_changed_rows` to the counts as deltas, once per `batch`."""
    deltas = (
        changed_rows[table].selectExpr(
            f"'{name}' AS column_name",
            f"stack(2, string({name}), 1L, string(previous.{name}), -1L) AS (value, row_count)",
        )
        for table, name in COUNTED_COLUMNS.items()
    )
    summary.replace(_sum_row_counts(summary.read(), *deltas), batch)


def _sum_row_counts(*dfs: DataFrame) -> DataFrame:
    groups = union_all(dfs).dropna().groupBy("column_name", "value")
    return groups.agg(F.sum("row_count").alias("row_count")).filter("row_count > 0")


def monthly_folders_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition orders by purchase month, then merge by rewriting only the affected partitions."""
    data = Dataset(spark, data_dir)
    target = MonthPartitionedOrders(
        create_scratch_folder(spark, "monthly") / ORDERS.name
    )
    target.create(data.stored(ORDERS))
    counts = target.read().groupBy(MONTH_COLUMN).agg(count("*").alias("rows_before"))
    before = materialize(counts, "month-sizes")
    rewritten_months = target.refresh(
        newest_versions(data.resent(ORDERS), ORDERS), "resent"
    )
    delivered_count = expr("count_if(order_status = 'delivered') AS delivered_after")
    after = (
        target.read()
        .groupBy(MONTH_COLUMN)
        .agg(count("*").alias("rows_after"), delivered_count)
    )
    months = before.join(after, MONTH_COLUMN, "full").fillna(0)
    return months.withColumn(
        "rewritten", col(MONTH_COLUMN).cast("string").isin(rewritten_months)
    )
