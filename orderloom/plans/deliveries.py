"""Jobs that validate, parse and load the backlog of CSV files delivered to the inbox."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_and, col, count, expr, isnull, lit, struct, when

from orderloom.operators.claims import find_rejected_batches
from orderloom.operators.cleaning import (
    parse_records,
    clean_records,
    fault,
    to_stored_types,
)
from orderloom.operators.dedup import keep_first
from orderloom.operators.profile import union_per_entity
from orderloom.operators.skew import HotKeys, key_sketch, salted_join
from orderloom.session import cached, coalesce_for_sketch, run_concurrently
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.sources.inbox import IS_READABLE, file_verdicts, get_readable_records
from orderloom.sources.store import ParquetStore
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, ROW_POS, TABLES, Table

DELIVERY = "delivery_id"


def csv_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each delivered CSV file is readable, with the reason if it is not."""
    return file_verdicts(Dataset(spark, data_dir).delivered_chunks()).select(
        "file_id", "entity", "verdict", "header_fields", "records", "short_records"
    )


def csv_read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered orders files, whose headers differ, into one typed table."""
    return parse_typed_records(
        Dataset(spark, data_dir).delivered_chunks([ORDERS]), ORDERS
    )


def csv_read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered payments files; a malformed number fails its file instead of becoming 0."""
    return parse_typed_records(
        Dataset(spark, data_dir).delivered_chunks([PAYMENTS]), PAYMENTS
    )


def csv_read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the delivered reviews files, preserving quotes, commas and line breaks in the text."""
    return parse_typed_records(
        Dataset(spark, data_dir).delivered_chunks([REVIEWS]), REVIEWS
    )


def parse_typed_records(chunks: DataFrame, table: Table) -> DataFrame:
    """Parse a table's readable files into typed records, without filling nulls or dropping rows."""
    return parse_records(
        get_readable_records(chunks, file_verdicts(chunks), table), table
    ).drop(DELIVERY)


def etl_inbox_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the backlog of deliveries and return the outcome per delivery and table."""
    data = Dataset(spark, data_dir)
    return load_backlog(data.clone_store(), data.delivered_chunks(), "backlog")


def load_backlog(store: ParquetStore, chunks: DataFrame, batch: str) -> DataFrame:
    """Bulk-load deliveries with the same result as sequential strict loads in `delivery_id` order.

    No job is run per delivery. The outcome for orders depends only on earlier orders, the outcome
    for payments on those and on earlier payments, and so on. Each table is therefore resolved for
    all deliveries at once and appended as one batch. Rerunning with the same `batch` resumes.
    """
    verdicts = materialize(file_verdicts(chunks), "file-verdicts")
    delivered = run_concurrently(
        store.spark,
        lambda table: _Delivered.of(
            get_readable_records(chunks, verdicts, table), table
        ),
        TABLES,
    )
    outcomes = {}
    deliveries = (
        verdicts.select(DELIVERY).distinct().withColumn("is_running", lit(True))
    )
    for table in TABLES:
        files_by_delivery = verdicts.filter(col("entity") == table.name).groupBy(
            DELIVERY
        )
        readable_flags = files_by_delivery.agg(
            bool_and(expr(IS_READABLE)).alias("is_readable")
        )
        deliveries = deliveries.join(readable_flags, DELIVERY, "left")
        outcomes[table] = _load_table(store, table, delivered[table], deliveries, batch)
        is_running_expr = "outcome IN ('loaded', 'empty') AS is_running"
        deliveries = outcomes[table].selectExpr(DELIVERY, is_running_expr)
    return union_per_entity(outcomes.get).select(
        DELIVERY, "entity", "outcome", "rows_appended"
    )


@dataclass(frozen=True)
class _Delivered:
    """A table's first row per delivery and `key`, with the hot keys of each join column."""

    rows: DataFrame
    hot: dict[str, HotKeys]

    @classmethod
    def of(cls, records: DataFrame, table: Table) -> "_Delivered":
        position_columns = ["file_id", "record_number"]
        numbered = records.withColumn(ROW_POS, struct(*position_columns)).drop(
            *position_columns
        )
        deduplicated = keep_first(
            clean_records(numbered, table), [DELIVERY, *table.key]
        )
        deduplicated = deduplicated.withColumns(
            {"key": _key(table), "fault": fault(table)}
        )
        typed = to_stored_types(deduplicated, table, DELIVERY, "key", "fault")
        rows = materialize(typed, "delivered-rows")
        join_keys = (DELIVERY, "key", "order_id")
        sketch_aggs = (key_sketch([name]).alias(name) for name in join_keys)
        [sketches] = coalesce_for_sketch(rows).agg(*sketch_aggs).collect()
        spark = rows.sparkSession
        return cls(
            rows,
            {on: HotKeys.from_sketch(spark, [on], sketches[on]) for on in join_keys},
        )

    def join(self, rows: DataFrame, lookup: DataFrame, on: str, how: str) -> DataFrame:
        return salted_join(
            rows, lookup, [on], struct(DELIVERY, "key"), how, self.hot[on]
        )


def _load_table(
    store: ParquetStore,
    table: Table,
    delivered: _Delivered,
    deliveries: DataFrame,
    batch: str,
) -> DataFrame:
    """Determine each delivery's outcome for one table and append the accepted deliveries' rows."""
    target, rows = store.table(table), delivered.rows
    if table.parent:
        rows = delivered.join(
            rows, _get_order_arrivals(store, batch), "order_id", "inner"
        )
        rows = rows.filter(f"arrived_with IS NULL OR arrived_with <= {DELIVERY}")
    stored_keys = (
        target.read(without=batch)
        .select(_key(table), lit(True))
        .toDF("key", "is_stored")
    )
    rows = delivered.join(rows, stored_keys, "key", "left")

    def get_accepted_rows(outcomes: DataFrame) -> DataFrame:
        return delivered.join(
            rows, outcomes.filter("outcome = 'loaded'"), DELIVERY, "left_semi"
        )

    with cached(rows), cached(
        _get_provisional_outcomes(rows, deliveries)
    ) as provisional:
        claims = get_accepted_rows(provisional).selectExpr(
            f"{DELIVERY} AS batch", "key"
        )
        rejected_batches = find_rejected_batches(claims, delivered.hot["key"])
        outcomes = (
            provisional.join(rejected_batches, col("batch") == col(DELIVERY), "left")
            .withColumn("outcome", expr("IF(batch IS NULL, outcome, 'refused')"))
            .selectExpr(
                DELIVERY, "outcome", "IF(outcome = 'loaded', rows, 0) AS rows_appended"
            )
        )
        outcomes = materialize(outcomes, "outcomes")
        target.append(
            get_accepted_rows(outcomes).select(*table.columns, DELIVERY), batch
        )
    return outcomes


def _get_provisional_outcomes(rows: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each delivery's row count and `outcome`, ignoring key conflicts between deliveries."""
    delivery_stats = rows.groupBy(DELIVERY).agg(
        count("*").alias("rows"),
        expr("bool_or(fault IS NOT NULL OR is_stored) AS breaks_rule"),
    )
    outcome = (
        when(~col("is_running"), "not_run")
        .when(expr("is_readable IS NOT TRUE"), "unreadable")
        .when(isnull("rows"), "empty")
        .when(col("breaks_rule"), "refused")
        .otherwise("loaded")
    )
    return deliveries.join(delivery_stats, DELIVERY, "left").withColumn(
        "outcome", outcome
    )


def _get_order_arrivals(store: ParquetStore, batch: str) -> DataFrame:
    """Return each order's delivery id as `arrived_with`, null if stored before the backlog."""
    orders = store.table(ORDERS)
    batch_orders = orders.read_batches([batch], f"{DELIVERY} bigint")
    existing_orders = orders.read(without=batch).selectExpr("order_id", "NULL")
    return batch_orders.selectExpr("order_id", f"{DELIVERY} AS arrived_with").union(
        existing_orders
    )


def _key(table: Table) -> Column:
    """Concatenate the primary key columns; unambiguous, as only the first can contain a colon."""
    return expr(" || ':' || ".join(table.key))
