"""Predict which orders get a review score of 1 or 2 from delivery and payment features."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, isnull, lit

from orderloom.functions.measures import (
    IS_LOW_SCORE,
    IS_RATED,
    to_calendar_date,
    days_late,
    delivery_days,
)
from orderloom.models.features import (
    CUTOFF,
    safe_log1p,
    features,
    linear_score,
    with_order_features,
)
from orderloom.operators.skew import salted_join
from orderloom.session import cached
from orderloom.sources.dataset import Dataset
from orderloom.tables import TABLES


def predict_low_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the low-score probability of rated reviews for purchases from April 2018 onward."""
    return predict_low_review_probability(*map(Dataset(spark, data_dir).stored, TABLES))


def predict_low_review_probability(
    orders: DataFrame, payments: DataFrame, reviews: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit a logistic regression on orders purchased before the cutoff and score the later ones.

    Reviews supply only the label. Each order has the same total sample weight, split across its
    reviews, so that an order with many reviews cannot dominate the model.
    """
    rated_df = reviews.filter(IS_RATED).selectExpr(
        "review_id", "order_id", f"{IS_LOW_SCORE} AS is_low"
    )
    delivery_features = {
        "never arrived": isnull("order_delivered_customer_date"),
        "never shipped": isnull("order_delivered_carrier_date"),
        "marked delivered": col("order_status") == "delivered",
        "late": days_late() > 0,
        "days late": safe_log1p(days_late()),
        "days on the way": safe_log1p(delivery_days()),
    }
    features_df = with_order_features(orders, payments, delivery_features)
    is_before_cutoff = to_calendar_date("order_purchase_timestamp") < cutoff
    weighted_labels = expr(
        "stack(2, 1D, low_share, 0D, 1 - low_share) AS (label, weight)"
    )
    train_df = (
        rated_df.groupBy("order_id")
        .agg(expr("avg(int(is_low)) AS low_share"))
        .join(features_df.filter(is_before_cutoff), "order_id")
        .select(features(), weighted_labels)
        .filter("weight > 0")
    )
    probability = _fit_probability(train_df).alias("low_probability")
    predictions_df = features_df.filter(~is_before_cutoff).select(
        "order_id", probability
    )
    scored_df = salted_join(
        rated_df, predictions_df, ["order_id"], "review_id", "inner"
    )
    return scored_df.select(*rated_df.columns, "low_probability")


def _fit_probability(train_df: DataFrame) -> Column:
    """Fit and return a probability column: the label if there is only one class, 0.5 if no data."""
    with cached(train_df):
        [(min_label, max_label)] = train_df.agg(
            F.min("label"), F.max("label")
        ).collect()
        if min_label == max_label:
            return lit(0.5 if min_label is None else min_label)
        estimator = LogisticRegression(
            weightCol="weight", regParam=0.001, maxIter=30, tol=1e-3
        )
        return 1 / (1 + exp(-linear_score(estimator.fit(train_df))))
