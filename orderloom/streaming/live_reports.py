"""Reports that are updated incrementally after each micro-batch, without a full recompute."""

from abc import ABC, abstractmethod
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    current_timestamp,
    desc,
    lit,
    row_number,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.measures import mean_score
from orderloom.operators.cleaning import clean_records, select_valid_rows
from orderloom.operators.ranking import top_n_per_group
from orderloom.plans.reports import TOP_N
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import Location, create_scratch_folder
from orderloom.sources.parquet_table import ParquetTable
from orderloom.streaming.replay import replay
from orderloom.streaming.runner import (
    MicroBatch,
    StreamOptions,
    deduplicate_stream,
    create_seed_stream,
    start,
)
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, ROW_POS


class LiveReport(ABC):
    """Base class that merges each micro-batch into a small `report` table and overwrites it."""

    schema: str

    def __init__(self, root: Location):
        self.report = ParquetTable(root / "report", self.schema)

    def start(self, records_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Start the streaming query that keeps the report up to date."""
        return start(self._entries(records_df), self._write, options)

    def replayed(self, records_df: DataFrame) -> DataFrame:
        """Replay a static DataFrame through the stream and return the final report."""
        replay(self.start, records_df)
        return self.report.read()

    @abstractmethod
    def _entries(self, records_df: DataFrame) -> DataFrame:
        """Return the stream of incremental updates to the report."""

    @abstractmethod
    def _combine(self, entries_df: DataFrame) -> DataFrame:
        """Compute the report from the union of its previous rows and a batch's updates."""

    def _write(self, batch: MicroBatch) -> None:
        previous_df = self.report.read().select(batch.rows.columns)
        self.report.replace(self._combine(previous_df.union(batch.rows)), batch.name)


class DailyOrdersReport(LiveReport):
    """Deduplicated raw order counts by purchase day and status, with no cutoff for late data."""

    schema = (
        "purchase_day date, order_status string, orders bigint, "
        "first_purchase timestamp_ntz, last_purchase timestamp_ntz"
    )

    def _entries(self, records_df: DataFrame) -> DataFrame:
        orders_df = clean_records(records_df, ORDERS).selectExpr(
            ROW_POS, "order_id", "order_status", "order_purchase_timestamp AS purchased"
        )
        deduplicated_df = deduplicate_stream(orders_df, ORDERS.key).dropna()
        return deduplicated_df.selectExpr(
            "date(purchased) AS purchase_day",
            "order_status",
            "1L AS orders",
            "purchased AS first_purchase",
            "purchased AS last_purchase",
        )

    def _combine(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("purchase_day", "order_status").agg(
            F.sum("orders").alias("orders"),
            F.min("first_purchase").alias("first_purchase"),
            F.max("last_purchase").alias("last_purchase"),
        )


class PaymentReports(LiveReport):
    """Top three payment types and top three orders by payment count.

    The state store holds the count for every label. Counts only increase, so the new top three
    always come from the previous top three and the labels updated in the batch.
    """

    schema = "report string, place int, label string, payment_count bigint"

    def _entries(self, records_df: DataFrame) -> DataFrame:
        unpivot_expr = "stack(2, 'top_payment_types', payment_type, 'top_orders_by_payments', order_id)"
        labels_df = records_df.selectExpr(f"{unpivot_expr} AS (report, label)")
        return labels_df.groupBy("report", "label").agg(
            count("*").alias("payment_count")
        )

    def _combine(self, entries_df: DataFrame) -> DataFrame:
        latest_count = F.max("payment_count").alias("payment_count")
        counts_df = entries_df.groupBy("report", "label").agg(latest_count)
        return top_n_per_group(counts_df, ["report"], "label", "payment_count", TOP_N)


class ReviewReports(LiveReport):
    """Scores of valid, deduplicated raw reviews, ranked by frequency, with the overall mean."""

    schema = (
        "review_score tinyint, reviews bigint, place int, overall_average decimal(7,4)"
    )

    def _entries(self, records_df: DataFrame) -> DataFrame:
        scores_df = select_valid_rows(records_df, REVIEWS, ROW_POS).select(
            ROW_POS, "review_id", "review_score"
        )
        return deduplicate_stream(scores_df, REVIEWS.key).selectExpr(
            "review_score", "1L AS reviews"
        )

    def _combine(self, entries_df: DataFrame) -> DataFrame:
        """Rank the scores. The unpartitioned windows process one row per score, 256 at most."""
        rank_window = Window.orderBy(desc("reviews"), "review_score")
        global_window = rank_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        score_sum = F.sum(col("reviews") * col("review_score")).over(global_window)
        return (
            entries_df.groupBy("review_score")
            .agg(F.sum("reviews").alias("reviews"))
            .withColumn("place", row_number().over(rank_window))
            .withColumn(
                "overall_average",
                mean_score(score_sum, F.sum("reviews").over(global_window)),
            )
        )


class StatusReport(LiveReport):
    """Stored order counts by status, updated from raw corrections that may arrive out of order.

    The state store is seeded once with the stored statuses, then collects each order's versions
    with their batch timestamps. This gives the latest version both before and after a batch without
    a Python call per order. A status change decrements the count of the old status and increments
    the count of the new one.
    """

    schema = "order_status string, status_count bigint"

    def __init__(self, root: Location, stored_orders: DataFrame):
        super().__init__(root)
        min_row_pos = lit(-(2**63)).alias(ROW_POS)
        self.stored = stored_orders.select("order_id", min_row_pos, "order_status")

    def start(self, records_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        versions_df = select_valid_rows(records_df, ORDERS, ROW_POS).select(
            self.stored.columns
        )
        return super().start(
            create_seed_stream(self.stored, options, "statuses").union(versions_df),
            options,
        )

    def _entries(self, records_df: DataFrame) -> DataFrame:
        """Return status count deltas, deduplicating orders map-side first to avoid hot keys."""

        def keep_latest_versions(
            pdfs: Iterator[pd.DataFrame],
        ) -> Iterator[pd.DataFrame]:
            for pdf in pdfs:
                yield pdf.sort_values(ROW_POS).drop_duplicates("order_id", keep="last")

        deduplicated_df = records_df.mapInPandas(
            keep_latest_versions, records_df.schema.toNullable()
        )
        version = struct(
            ROW_POS, "order_status", current_timestamp().alias("batch_time")
        )
        versions_df = deduplicated_df.select("order_id", version.alias("version"))
        history_df = versions_df.groupBy("order_id").agg(
            collect_list("version").alias("versions")
        )
        prior_versions_expr = (
            "filter(versions, version -> version.batch_time != current_timestamp())"
        )
        deltas_expr = (
            f"stack(2, array_max(versions), 1L, array_max({prior_versions_expr}), -1L)"
        )
        return (
            history_df.selectExpr(f"{deltas_expr} AS (version, status_count)")
            .where("version IS NOT NULL")
            .select("version.order_status", "status_count")
        )

    def _combine(self, entries_df: DataFrame) -> DataFrame:
        counts_df = entries_df.groupBy("order_status").agg(
            F.sum("status_count").alias("status_count")
        )
        return counts_df.where("status_count > 0")


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the orders export into live counts per purchase day and status."""
    report = DailyOrdersReport(create_scratch_folder(spark, "daily-orders"))
    return report.replayed(Dataset(spark, data_dir).export(ORDERS))


def stream_status_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the resent orders into a live report of orders by status."""
    dataset = Dataset(spark, data_dir)
    report = StatusReport(
        create_scratch_folder(spark, "status-report"), dataset.stored(ORDERS)
    )
    return report.replayed(dataset.resent(ORDERS))


def stream_payment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the stored payments into live top-N rankings of payment types and orders."""
    report = PaymentReports(create_scratch_folder(spark, "payment-reports"))
    return report.replayed(Dataset(spark, data_dir).stored(PAYMENTS))


def stream_review_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reviews export into a live ranking of scores with their mean."""
    report = ReviewReports(create_scratch_folder(spark, "review-reports"))
    return report.replayed(Dataset(spark, data_dir).export(REVIEWS))
