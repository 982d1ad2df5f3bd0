"""Predict an order's delivery time in days from features available at purchase time."""

from datetime import date

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    weekday,
    when,
)

from orderloom.functions.measures import to_calendar_date, days_between, delivery_days
from orderloom.models.features import (
    CUTOFF,
    safe_log1p,
    features,
    linear_score,
    with_order_features,
)
from orderloom.session import cached
from orderloom.sources.dataset import Dataset
from orderloom.tables import ORDERS, PAYMENTS


def predict_delivery_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual delivery days for orders purchased from April 2018 onward."""
    dataset = Dataset(spark, data_dir)
    return expected_delivery_days(dataset.stored(ORDERS), dataset.stored(PAYMENTS))


def expected_delivery_days(
    orders: DataFrame, payments: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Fit a linear regression on orders purchased before the cutoff and score the later ones.

    Features use only the purchase time, the estimated delivery date and the payments. The label
    is log-transformed, so the model targets the typical delivery time rather than a mean skewed
    by lost parcels. Without training data, it falls back to the estimated delivery date.
    """
    purchase_date = to_calendar_date("order_purchase_timestamp")
    log_promised_days = safe_log1p(
        days_between("order_purchase_timestamp", "order_estimated_delivery_date")
    )
    weekday_flags = {
        f"weekday {day}": weekday(purchase_date) == day for day in range(1, 7)
    }
    has_valid_delivery = expr(
        "order_delivered_customer_date >= order_purchase_timestamp"
    )
    features_df = with_order_features(
        orders, payments, {"promised days": log_promised_days, **weekday_flags}
    )
    features_df = features_df.withColumn(
        "actual_days", when(has_valid_delivery, delivery_days())
    )
    train_df = features_df.filter((purchase_date < cutoff) & has_valid_delivery)
    log_prediction = _fit_log_days(
        train_df.select(features(), log1p("actual_days").alias("label"))
    )
    return features_df.filter(purchase_date >= cutoff).select(
        "order_id",
        "actual_days",
        expm1(coalesce(log_prediction, log_promised_days)).alias("predicted_days"),
    )


def _fit_log_days(train_df: DataFrame) -> Column:
    """Fit and return a prediction clipped to the training label range; null without any data."""
    with cached(train_df):
        [(min_label, max_label)] = train_df.agg(
            F.min("label"), F.max("label")
        ).collect()
        if min_label == max_label:
            return lit(min_label)
        model = LinearRegression(solver="normal", regParam=0.001).fit(train_df)
        return least(greatest(linear_score(model), lit(min_label)), lit(max_label))
