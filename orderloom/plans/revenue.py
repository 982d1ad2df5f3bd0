"""Revenue reports: order summaries, subtotals, payment method mix and installments due.

Payments and reviews are pre-aggregated per order before they are joined to orders. This reduces a
skewed order to a few rows in each join and prevents fan-out between reviews and payments.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_join,
    col,
    collect_set,
    count,
    count_if,
    expr,
    max_by,
    row_number,
    sort_array,
    struct,
    zeroifnull,
)

from orderloom.functions.measures import (
    MONEY_TOTAL_TYPE,
    days_late,
    delivery_days,
    sum_money,
    purchase_month,
)
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import ORDERS, PAYMENTS, TABLES

MAX_INSTALLMENTS = 120


def order_summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize a denormalized table with one row per stored order, for downstream analysis."""
    stored_dfs = map(Dataset(spark, data_dir).stored, TABLES)
    return materialize(summarize_orders(*stored_dfs), "order-summary")


def summarize_orders(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame
) -> DataFrame:
    """Return each order's total paid, largest payment's type, latest score and delivery times."""
    payment_sort_key = struct(
        "payment_value", -col("payment_sequential").cast("bigint")
    )
    review_sort_key = struct(
        "review_creation_date", "review_answer_timestamp", "review_id"
    )
    payment_stats = payments.groupBy("order_id").agg(
        count("*").alias("payment_count"),
        F.sum("payment_value").alias("paid_total"),
        max_by("payment_type", payment_sort_key).alias("main_payment_type"),
    )
    review_stats = reviews.groupBy("order_id").agg(
        count("*").alias("review_count"),
        max_by("review_score", review_sort_key).alias("latest_score"),
    )
    return (
        orders.join(payment_stats, "order_id", "left")
        .join(review_stats, "order_id", "left")
        .select(
            "order_id",
            "customer_id",
            "order_status",
            zeroifnull("payment_count").alias("payment_count"),
            zeroifnull("paid_total").cast(MONEY_TOTAL_TYPE).alias("paid_total"),
            "main_payment_type",
            zeroifnull("review_count").alias("review_count"),
            "latest_score",
            delivery_days().alias("delivery_days"),
            days_late().alias("days_late"),
        )
    )


def revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cube payments by purchase month, status and method; null marks a rolled-up dimension.

    Subtotals across methods count each order once, under its first method. This avoids a distinct
    count and lets the cube expand a few pre-aggregated rows instead of every payment.
    """
    dataset = Dataset(spark, data_dir)
    dimensions = ["purchase_month", "order_status", "payment_type"]
    order_window = Window.partitionBy("order_id").orderBy("payment_type")
    base_totals = (
        dataset.stored(PAYMENTS)
        .groupBy("order_id", "payment_type")
        .agg(count("*").alias("payments"), F.sum("payment_value").alias("paid_total"))
        .withColumn("is_first_method", row_number().over(order_window) == 1)
        .join(
            dataset.stored(ORDERS).select("order_id", purchase_month(), "order_status"),
            "order_id",
        )
        .groupBy(*dimensions)
        .agg(
            F.sum("payments").alias("payments"),
            count("*").alias("orders"),
            count_if("is_first_method").alias("orders_once"),
            F.sum("paid_total").alias("paid_total"),
        )
    )
    return base_totals.cube(*dimensions).agg(
        F.sum("payments").alias("payments"),
        expr("IF(grouping(payment_type) = 1, sum(orders_once), sum(orders))").alias(
            "orders"
        ),
        sum_money("paid_total").alias("paid_total"),
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders by their combination of payment methods, such as `card+voucher`."""
    orders = (
        Dataset(spark, data_dir)
        .stored(PAYMENTS)
        .groupBy("order_id")
        .agg(
            array_join(sort_array(collect_set("payment_type")), "+").alias("methods"),
            count("*").alias("payments"),
            F.sum("payment_value").alias("paid_total"),
        )
    )
    mix_totals = orders.groupBy("methods").agg(
        count("*").alias("orders"),
        F.sum("payments").alias("payments"),
        sum_money("paid_total").alias("paid_total"),
    )
    mix_totals = materialize(mix_totals, "method-mixes")
    return mix_totals.withColumn(
        "order_share", col("orders") / mix_totals.agg(F.sum("orders")).scalar()
    )


def installments_due_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split payments into monthly installments and total the amount due by month and method.

    Installments are truncated to whole cents, and the remainder is added to the first. A count
    outside 1 to 120 is a data entry error and is treated as 1. Payments with the same schedule are
    aggregated before the schedule is exploded into months.
    """
    dataset = Dataset(spark, data_dir)
    is_valid_count = f"payment_installments BETWEEN 1 AND {MAX_INSTALLMENTS}"
    cents = "bigint(payment_value * 100)"
    schedules = (
        dataset.stored(PAYMENTS)
        .withColumn("parts", expr(f"IF({is_valid_count}, payment_installments, 1)"))
        .groupBy("order_id", "payment_type", "parts")
        .agg(
            count("*").alias("payments"),
            expr(
                f"sum(CAST(({cents} div parts) * 0.01 AS decimal(10,2))) AS each_part"
            ),
            expr(f"sum({cents} % parts) * 0.01 AS remainder"),
        )
        .join(dataset.stored(ORDERS).select("order_id", purchase_month()), "order_id")
        .groupBy("purchase_month", "payment_type", "parts")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("payments", "each_part", "remainder")
            )
        )
    )
    return (
        schedules.withColumn("offset", expr("explode(sequence(0, parts - 1))"))
        .withColumn("amount", expr("each_part + IF(offset = 0, remainder, 0)"))
        .groupBy(
            add_months("purchase_month", "offset").alias("due_month"), "payment_type"
        )
        .agg(
            F.sum("payments").alias("installments"),
            sum_money("amount").alias("amount_due"),
        )
    )
