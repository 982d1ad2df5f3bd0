"""Detect issues that no table constraint catches: inconsistencies, sequence gaps, linked orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    lag,
    lit,
    shiftright,
    when,
)

from orderloom.functions.measures import MONEY_TOTAL_TYPE, to_calendar_date
from orderloom.operators.cleaning import any_of, nullify_missing_tokens
from orderloom.operators.components import connected_components
from orderloom.operators.skew import find_hot_keys, salted_join
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, ROW_POS

SEQUENCE_BLOCK_BITS = 12
LIFECYCLE_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
)


def order_consistency_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stored orders whose timestamps, status, payments or reviews are inconsistent."""
    dataset = Dataset(spark, data_dir)
    paid_orders = (
        dataset.stored(PAYMENTS)
        .select("order_id")
        .distinct()
        .withColumn("is_paid", lit(True))
    )
    first_review_date = F.min("review_creation_date").alias("first_review")
    reviewed_orders = dataset.stored(REVIEWS).groupBy("order_id").agg(first_review_date)
    purchase_date = to_calendar_date("order_purchase_timestamp")
    status = col("order_status")
    has_delivery_date = isnotnull("order_delivered_customer_date")
    fault_conditions = {
        "times_out_of_order": any_of(
            col(LIFECYCLE_COLUMNS[step]) < greatest(*LIFECYCLE_COLUMNS[: step + 1])
            for step in (1, 2, 3)
        ),
        "estimate_before_purchase": to_calendar_date("order_estimated_delivery_date")
        < purchase_date,
        "delivered_without_time": (status == "delivered") & ~has_delivery_date,
        "canceled_but_delivered": (status == "canceled") & has_delivery_date,
        "no_payment": isnull("is_paid"),
        "review_before_purchase": col("first_review") < purchase_date,
    }
    detected_faults = array(
        *(when(condition, fault) for fault, condition in fault_conditions.items())
    )
    return (
        dataset.stored(ORDERS)
        .join(paid_orders, "order_id", "left")
        .join(reviewed_orders, "order_id", "left")
        .select("order_id", explode(detected_faults).alias("fault"), "order_status")
        .filter(isnotnull("fault"))
    )


def payment_sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of missing numbers between 1 and each order's highest payment sequence.

    Sequence numbers are compared within blocks of 4,096, and only the first of each block is then
    compared across blocks. This spreads an order with very many payments over many tasks.
    """
    sequence_df = (
        Dataset(spark, data_dir)
        .stored(PAYMENTS)
        .filter("payment_sequential > 0")
        .selectExpr("order_id", "payment_sequential AS number")
        .withColumn("block", shiftright("number", SEQUENCE_BLOCK_BITS))
    )
    block_window = Window.partitionBy("order_id", "block").orderBy("number")
    full_block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = sequence_df.withColumns(
        {
            "previous": lag("number").over(block_window),
            "block_end": F.max("number").over(full_block_window),
        }
    ).filter("previous IS NULL OR previous < number - 1")
    block_unless_first_row = when(isnotnull("previous"), col("block"))
    cross_block_window = Window.partitionBy("order_id", block_unless_first_row).orderBy(
        "number"
    )
    previous_number = coalesce(
        "previous", lag("block_end", 1, 0).over(cross_block_window)
    )
    return (
        run_starts.withColumn("previous", previous_number)
        .filter("previous < number - 1")
        .selectExpr(
            "order_id",
            "previous + 1 AS gap_start",
            "number - 1 AS gap_end",
            "bigint(number - 1 - previous) AS missing_payments",
        )
    )


def double_charge_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List an order's identical charges under different sequence numbers, with the excess amount.

    Deduplication by key cannot detect them. Vouchers are excluded, as identical ones are normal.
    """
    return (
        Dataset(spark, data_dir)
        .stored(PAYMENTS)
        .filter("payment_value > 0 AND payment_type != 'voucher'")
        .groupBy("order_id", "payment_type", "payment_installments", "payment_value")
        .agg(
            count("*").alias("charges"),
            F.min("payment_sequential").alias("first_sequence"),
        )
        .filter("charges > 1")
        .withColumn(
            "excess_value", expr("(charges - 1) * payment_value").cast(MONEY_TOTAL_TYPE)
        )
    )


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the orders connected by shared review ids, a relationship that is lost on load.

    A review adds an edge from each of its orders to its lowest order id, avoiding all-pairs edges.
    """
    reviews_df = nullify_missing_tokens(
        Dataset(spark, data_dir).export(REVIEWS), REVIEWS
    )
    review_order_pairs = reviews_df.select(ROW_POS, "review_id", "order_id").dropna()
    first_orders = review_order_pairs.groupBy("review_id").agg(
        F.min("order_id").alias("node"),
        expr("min(order_id) < max(order_id) AS is_shared"),
    )
    first_orders = materialize(first_orders, "first-orders")
    hot_keys = find_hot_keys(review_order_pairs, REVIEWS.key)
    edges_df = salted_join(
        review_order_pairs,
        first_orders.filter("is_shared"),
        REVIEWS.key,
        ROW_POS,
        "inner",
        hot_keys,
    )
    components_df = connected_components(edges_df.select("order_id", "node"))
    component_sizes = (
        components_df.join(first_orders.groupBy("node").count(), "node", "left")
        .groupBy("root")
        .agg(count("*").alias("group_orders"), F.sum("count").alias("group_reviews"))
    )
    return salted_join(
        components_df, component_sizes, ["root"], "node", "inner"
    ).selectExpr(
        "node AS order_id", "root AS group_id", "group_orders", "group_reviews"
    )
