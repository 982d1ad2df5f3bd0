"""The five standard reports on the stored tables, plus monthly and normalized-label variants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, struct

from orderloom.functions.measures import mean_score, purchase_month
from orderloom.functions.text import fold_case_and_accents
from orderloom.operators.ranking import top_n_by_count, top_n_per_group
from orderloom.session import union_all
from orderloom.sources.dataset import Dataset
from orderloom.sources.store import Store
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, TABLES

TOP_N = 3


def count_orders_by_status(orders: DataFrame) -> DataFrame:
    """Count orders per exact status value."""
    return orders.groupBy("order_status").agg(count("*").alias("status_count"))


def rank_payment_types(payments: DataFrame) -> DataFrame:
    """Return the three payment types with the most payments."""
    return top_n_by_count(payments, "payment_type", "payment_count", TOP_N)


def rank_review_scores(reviews: DataFrame) -> DataFrame:
    """Return the three most frequent scores. Despite its name, `orders_count` counts reviews."""
    return top_n_by_count(reviews, "review_score", "orders_count", TOP_N)


def rank_orders_by_payment_count(payments: DataFrame) -> DataFrame:
    """Return the three orders with the most payment rows."""
    return top_n_by_count(payments, "order_id", "payment_count", TOP_N)


def compute_average_score(reviews: DataFrame) -> DataFrame:
    """Return the mean score, or null if there are no reviews. Missing scores count as 0."""
    mean = mean_score(F.sum("review_score"), count("*"))
    return reviews.agg(mean.alias("average_review_score"))


def build_standard_reports(store: Store) -> DataFrame:
    """Return all five reports for a store as (`report`, `label`, `value`) rows."""
    orders, payments, reviews = map(store.read, TABLES)
    reports = {
        "orders_by_status": count_orders_by_status(orders),
        "top_payment_types": rank_payment_types(payments),
        "top_review_scores": rank_review_scores(reviews),
        "top_orders_by_payments": rank_orders_by_payment_count(payments),
        "average_review_score": compute_average_score(reviews).select(lit("all"), "*"),
    }
    return union_all(
        report_df.toDF("label", "value").selectExpr(
            f"'{name}' AS report",
            "string(label) AS label",
            "CAST(value AS decimal(24,4)) AS value",
        )
        for name, report_df in reports.items()
    )


def orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of stored orders per status."""
    return count_orders_by_status(Dataset(spark, data_dir).stored(ORDERS))


def top_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most used payment types, breaking ties in code point order."""
    return rank_payment_types(Dataset(spark, data_dir).stored(PAYMENTS))


def top_review_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three most frequent review scores, breaking ties by the lower score."""
    return rank_review_scores(Dataset(spark, data_dir).stored(REVIEWS))


def top_orders_by_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the three orders with the most payments, breaking ties by ID in code point order."""
    return rank_orders_by_payment_count(Dataset(spark, data_dir).stored(PAYMENTS))


def average_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mean review score to four decimal places."""
    return compute_average_score(Dataset(spark, data_dir).stored(REVIEWS))


def reports_folded_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count statuses and payment types, grouped as under a case- and accent-insensitive collation.

    Each group is labeled with its most frequent spelling. Rows are pre-aggregated by exact
    spelling, so only the few distinct labels need to be normalized.
    """
    dataset = Dataset(spark, data_dir)
    labels_df = union_all(
        dataset.stored(table).selectExpr(f"'{name}' AS column_name", f"{name} AS label")
        for table, name in ((ORDERS, "order_status"), (PAYMENTS, "payment_type"))
    )
    label_counts_df = labels_df.groupBy("column_name", "label").count()
    return (
        label_counts_df.groupBy(
            "column_name", fold_case_and_accents(col("label")).alias("folded")
        )
        .agg(
            min_by("label", struct(-col("count"), "label")).alias("label"),
            count("*").alias("spellings"),
            F.sum("count").alias("row_count"),
        )
        .drop("folded")
    )


def top_three_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top three payment types, review scores and orders for each purchase month.

    Payments and reviews are pre-aggregated per order, so the joins to orders have no hot keys.
    """
    dataset = Dataset(spark, data_dir)
    order_months_df = dataset.stored(ORDERS).select("order_id", purchase_month())
    payment_counts_df = (
        dataset.stored(PAYMENTS).groupBy("order_id", "payment_type").count()
    )
    review_counts_df = (
        dataset.stored(REVIEWS).groupBy("order_id", "review_score").count()
    )

    def rank_by_month(
        report_name: str, per_order_df: DataFrame, label_col: str
    ) -> DataFrame:
        by_month = per_order_df.join(order_months_df, "order_id").groupBy(
            "purchase_month", label_col
        )
        counts_df = by_month.agg(F.sum("count").alias("row_count"))
        return top_n_per_group(
            counts_df, ["purchase_month"], label_col, "row_count", TOP_N
        ).selectExpr(
            "purchase_month",
            f"'{report_name}' report",
            "place",
            f"string({label_col}) label",
            "row_count",
        )

    return union_all(
        [
            rank_by_month("top_payment_types", payment_counts_df, "payment_type"),
            rank_by_month("top_review_scores", review_counts_df, "review_score"),
            rank_by_month("top_orders_by_payments", payment_counts_df, "order_id"),
        ]
    )
