"""Customer retention: monthly cohorts and repeat purchases after a review."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, desc, isnull, month, struct, year

from orderloom.functions.measures import (
    to_calendar_date,
    days_between,
    sum_money,
    purchase_month,
)
from orderloom.operators.skew import salted_join
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS


def with_paid_total(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Add the sum of each order's payments, null if it has none."""
    paid_totals = payments.groupBy("order_id").agg(
        F.sum("payment_value").alias("paid_total")
    )
    return orders.join(paid_totals, "order_id", "left")


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention and payment totals for each first-purchase-month cohort.

    Orders are pre-aggregated to one row per customer and month, which bounds the partition size
    of both windows.
    """
    data = Dataset(spark, data_dir)
    active_months = (
        with_paid_total(data.stored(ORDERS), data.stored(PAYMENTS))
        .groupBy("customer_id", purchase_month())
        .agg(count("*").alias("orders"), F.sum("paid_total").alias("paid_total"))
        .withColumn(
            "cohort_month",
            F.min("purchase_month").over(Window.partitionBy("customer_id")),
        )
    )
    months_since = _month_index("purchase_month") - _month_index("cohort_month")
    cohorts = active_months.groupBy(
        "cohort_month", months_since.alias("months_since")
    ).agg(
        count("*").alias("customers"),
        F.sum("orders").alias("orders"),
        sum_money("paid_total").alias("paid_total"),
    )
    cohort_size = F.max("customers").over(Window.partitionBy("cohort_month"))
    return cohorts.withColumn("retention", col("customers") / cohort_size)


def next_order_after_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each review to its customer's first purchase on a later day, if there is one.

    Orders and reviews are aggregated to one row per customer and day. This bounds each window
    partition by the number of calendar days and avoids joining a review to every later order.
    """
    data = Dataset(spark, data_dir)
    orders = data.stored(ORDERS).withColumn(
        "day", to_calendar_date("order_purchase_timestamp")
    )
    order_customers = orders.select("order_id", "customer_id")
    reviews = salted_join(
        data.stored(REVIEWS), order_customers, ORDERS.key, "review_id", "inner"
    ).selectExpr(
        "review_id", "review_score", "customer_id", "review_creation_date AS day"
    )
    reviews = materialize(reviews, "customer-reviews")

    customer_day_key = ["customer_id", "day"]
    purchase = struct("order_purchase_timestamp", "order_id").alias("purchase")
    latest_first_window = Window.partitionBy("customer_id").orderBy(desc("day"))
    later_days_window = latest_first_window.rowsBetween(Window.unboundedPreceding, -1)
    next_purchases = (
        orders.select(*customer_day_key, purchase)
        .unionByName(reviews.select(*customer_day_key), allowMissingColumns=True)
        .groupBy(*customer_day_key)
        .agg(
            F.min("purchase").alias("first"),
            bool_or(isnull("purchase")).alias("has_review"),
        )
        .withColumn("next", F.min("first").over(later_days_window))
        .filter("has_review AND next IS NOT NULL")
        .select(*customer_day_key, "next.*")
    )
    return salted_join(reviews, next_purchases, customer_day_key, "review_id").select(
        "review_id",
        "review_score",
        "customer_id",
        col("order_id").alias("next_order_id"),
        days_between("day", "order_purchase_timestamp").alias("days_to_next"),
    )


def _month_index(column_name: str) -> Column:
    return 12 * year(column_name) + month(column_name)
