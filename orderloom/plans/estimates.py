"""Estimates from mergeable sketches, for queries whose exact result would shuffle every key."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    xxhash64,
)

from orderloom.functions.fields import parse_text
from orderloom.functions.measures import purchase_month
from orderloom.operators.bloom import build_bloom_filter, filter_definitely_absent
from orderloom.operators.cleaning import nullify_missing_tokens
from orderloom.operators.profile import aggregate_per_column, union_per_entity
from orderloom.session import coalesce_for_sketch
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import (
    AMOUNT,
    CHILD_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    ROW_POS,
    Table,
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
PERCENTILES = (50, 90, 99)
QUANTILE_ACCURACY = 5_000
HEAVY_KEY_COLUMNS = {ORDERS: "customer_id", PAYMENTS: "order_id", REVIEWS: "order_id"}
HEAVY_KEY_MIN_SHARE = 0.0015
# With this many counters, the frequent-items sketch error is below 0.03% of the row count.
HEAVY_KEY_COUNTERS = 10_000


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every export column, as a cheap key check before a load."""
    data = Dataset(spark, data_dir)
    return union_per_entity(
        lambda table: aggregate_per_column(
            coalesce_for_sketch(nullify_missing_tokens(data.export(table), table)),
            table.fields,
            lambda field: {
                "non_null_count": count(field.name),
                "distinct_estimate": hll_sketch_estimate(
                    hll_sketch_agg(field.name, HLL_REGISTER_BITS)
                ),
            },
        )
    )


def approx_monthly_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct customers from one saved sketch per month."""
    sketches = customer_sketches(Dataset(spark, data_dir).stored(ORDERS))
    return estimate_customers_from_sketches(materialize(sketches, "customer-sketches"))


def customer_sketches(orders: DataFrame) -> DataFrame:
    """Return each purchase month's order count and customer HLL sketch (at most 16 KiB).

    Ids are hashed first because the sketch ignores empty strings.
    """
    sketch = hll_sketch_agg(xxhash64("customer_id"), HLL_REGISTER_BITS)
    orders_by_month = coalesce_for_sketch(orders).groupBy(purchase_month())
    return orders_by_month.agg(count("*").alias("orders"), sketch.alias("sketch"))


def estimate_customers_from_sketches(sketches: DataFrame) -> DataFrame:
    """Return monthly and cumulative estimates, one row per month, from `customer_sketches` only."""
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("purchase_month"))
    return sketches.select(
        "purchase_month",
        "orders",
        hll_sketch_estimate("sketch").alias("customers_estimate"),
        hll_sketch_estimate(cumulative_sketch).alias("customers_to_date_estimate"),
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 payment value per payment type, within 0.02% rank error."""
    cents = (col("payment_value") * 100).cast("bigint")
    estimates = percentile_approx(
        cents, [p / 100 for p in PERCENTILES], QUANTILE_ACCURACY
    )
    by_percentile = map_from_arrays(lit(list(PERCENTILES)), "estimates")
    return (
        coalesce_for_sketch(Dataset(spark, data_dir).stored(PAYMENTS))
        .groupBy("payment_type")
        .agg(count("*").alias("payments"), estimates.alias("estimates"))
        .select("*", explode(by_percentile).alias("percentile", "cents"))
        .withColumn("value_estimate", expr("cents * 0.01").cast(AMOUNT))
        .select("payment_type", "percentile", "payments", "value_estimate")
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter customer and order ids without counting every key.

    Every id with over 0.2% of its table's rows is reported, and none with under 0.1%.
    """
    data = Dataset(spark, data_dir)

    def find_heavy_keys(table: Table) -> DataFrame:
        top_k_expr = (
            f"approx_top_k({HEAVY_KEY_COLUMNS[table]}, 1000, {HEAVY_KEY_COUNTERS})"
        )
        return (
            coalesce_for_sketch(data.stored(table))
            .selectExpr("count(*) AS table_rows", f"{top_k_expr} AS heaviest")
            .selectExpr("table_rows", "inline(heaviest) AS (key_id, rows_estimate)")
            .filter(f"rows_estimate > {HEAVY_KEY_MIN_SHARE} * table_rows")
            .select("key_id", "table_rows", "rows_estimate")
        )

    return union_per_entity(find_heavy_keys)


def approx_orphan_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag orphans in the export using a saved Bloom filter of order ids (2 bytes per order).

    A row with a known order is never flagged; Bloom filter false positives leave a small share of
    unknown ids undetected.
    """
    data = Dataset(spark, data_dir)
    order_id = parse_text("order_id").alias("order_id")
    order_ids = (
        data.stored(ORDERS)
        .select("order_id")
        .union(data.export(ORDERS).select(order_id))
    )
    bloom = materialize(build_bloom_filter(order_ids, "order_id"), "order-filter")
    child_rows = union_per_entity(
        lambda table: data.export(table).select(ROW_POS, order_id), CHILD_TABLES
    )
    return filter_definitely_absent(child_rows, "order_id", bloom, ROW_POS)
