"""Cluster customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, datediff, lit, stddev_pop, struct

from orderloom.functions.measures import to_calendar_date, sum_money
from orderloom.models.features import SEED, safe_log1p
from orderloom.plans.customers import with_paid_total
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.tables import ORDERS, PAYMENTS

NUM_SEGMENTS = 5
RFM_COLUMNS = ("recency_days", "orders", "paid_total")


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's RFM metrics and their assignment to one of five k-means segments."""
    dataset = Dataset(spark, data_dir)
    return segment_customers(
        buying_habits(dataset.stored(ORDERS), dataset.stored(PAYMENTS))
    )


def buying_habits(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """Compute RFM metrics per customer, with recency in days before the latest purchase overall."""
    last_purchase = F.max(to_calendar_date("order_purchase_timestamp")).alias(
        "last_purchase"
    )
    totals = count("*").alias("orders"), sum_money("paid_total").alias("paid_total")
    customers_df = (
        with_paid_total(orders, payments)
        .groupBy("customer_id")
        .agg(last_purchase, *totals)
    )
    recency = datediff(orders.agg(last_purchase).scalar(), "last_purchase")
    return customers_df.withColumn("recency_days", recency).select(
        "customer_id", *RFM_COLUMNS
    )


def segment_customers(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Add a `segment` column by running k-means on the standardized, log-scaled RFM metrics."""
    rfm_df = materialize(rfm_df, "buying-habits")
    log_cols = [safe_log1p(F.col(name)) for name in RFM_COLUMNS]
    [stats] = rfm_df.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).collect()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return rfm_df.withColumn("segment", lit(0))
    features_df = rfm_df.withColumn("features", array_to_vector(array(*scaled_cols)))
    kmeans = KMeans(
        k=num_segments, predictionCol="segment", seed=SEED, maxIter=30, tol=0.01
    )
    return kmeans.fit(features_df).transform(features_df).drop("features")
