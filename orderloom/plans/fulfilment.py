"""Order fulfilment metrics: delivery funnel, stage durations and daily backlog."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnotnull,
    lead,
    least,
    when,
)

from orderloom.functions.measures import (
    to_calendar_date,
    days_late,
    purchase_month,
    seconds_between,
)
from orderloom.operators.ranking import exact_percentiles
from orderloom.sources.dataset import Dataset
from orderloom.tables import ORDERS

BACKLOG_EXCLUDED_STATUSES = ("canceled", "unavailable")
STAGES = {
    "approval": ("order_purchase_timestamp", "order_approved_at"),
    "handover": ("order_approved_at", "order_delivered_carrier_date"),
    "transit": ("order_delivered_carrier_date", "order_delivered_customer_date"),
    "total": ("order_purchase_timestamp", "order_delivered_customer_date"),
}


def delivery_funnel_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count approved, shipped, delivered and late orders per purchase month.

    Counts are based on timestamps, not status. Delivery at any time on the estimated day is on time.
    """
    funnel = (
        Dataset(spark, data_dir)
        .stored(ORDERS)
        .groupBy(purchase_month())
        .agg(
            count("*").alias("orders"),
            count("order_approved_at").alias("approved"),
            count("order_delivered_carrier_date").alias("shipped"),
            count("order_delivered_customer_date").alias("delivered"),
            count_if(days_late() > 0).alias("late"),
        )
    )
    return funnel.withColumn(
        "on_time_rate", expr("try_divide(delivered - late, delivered)")
    )


def delivery_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration of each stage per purchase month.

    A stage is included only if both of its timestamps are non-null and in chronological order.
    """
    duration_columns = (
        seconds_between(*bounds).alias(stage) for stage, bounds in STAGES.items()
    )
    durations = (
        Dataset(spark, data_dir)
        .stored(ORDERS)
        .select(purchase_month(), *duration_columns)
        .unpivot("purchase_month", None, "stage", "seconds")
        .filter(isnotnull("seconds"))
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    group_keys = ["purchase_month", "stage"]
    return exact_percentiles(durations, group_keys, "seconds", percentiles).selectExpr(
        *group_keys,
        "count AS orders",
        "double(total) / count AS mean_seconds",
        *percentiles
    )


def daily_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count undelivered and overdue orders on each day from the first to the last purchase.

    An order contributes +1 on the day it opens or becomes overdue, and -1 on delivery. The deltas
    are aggregated per day, so the running total processes one row per day rather than per order.
    """
    orders = (
        Dataset(spark, data_dir)
        .stored(ORDERS)
        .select(
            to_calendar_date("order_purchase_timestamp").alias("purchased"),
            to_calendar_date("order_delivered_customer_date").alias("delivered"),
            to_calendar_date("order_estimated_delivery_date").alias("estimated"),
            col("order_status").isin(*BACKLOG_EXCLUDED_STATUSES).alias("is_void"),
        )
        .selectExpr(
            "*",
            "greatest(purchased, estimated + 1) AS overdue_from",
            "int(NOT is_void AND nvl(delivered > purchased, true)) AS opens",
            "int(NOT is_void AND nvl(delivered > overdue_from, true)) AS lapses",
        )
    )
    daily_deltas = (
        orders.selectExpr(
            """stack(3, purchased, opens, 0, true,
                        overdue_from, 0, lapses, false,
                        delivered, -opens, -lapses, false) AS (day, opened, lapsed, is_purchase)"""
        )
        .filter(isnotnull("day"))
        .groupBy("day")
        .agg(
            F.sum("opened").alias("opened"),
            F.sum("lapsed").alias("lapsed"),
            F.max(when(col("is_purchase"), col("day"))).alias("purchase_day"),
        )
    )
    running_window = Window.orderBy("day")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    interval_end = lead("day").over(running_window) - 1
    backlog_intervals = daily_deltas.select(
        greatest("day", F.min("purchase_day").over(full_window)).alias("first_day"),
        least(interval_end, F.max("purchase_day").over(full_window)).alias("last_day"),
        F.sum("opened").over(running_window).alias("open_orders"),
        F.sum("lapsed").over(running_window).alias("overdue_orders"),
    )
    return backlog_intervals.filter("first_day <= last_day").selectExpr(
        "explode(sequence(first_day, last_day)) AS day", "open_orders", "overdue_orders"
    )
