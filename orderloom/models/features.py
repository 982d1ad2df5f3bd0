"""What the models share: the date that ends their training data, and the numbers about an order."""

from collections.abc import Mapping
from datetime import date

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    expr,
    greatest,
    lit,
    log1p,
    zeroifnull,
)

CUTOFF = date(2018, 4, 1)
PAYMENT_METHODS = ("card", "slip", "voucher", "debit", "transfer", "wallet")
SEED = 7


def with_order_features(
    orders: DataFrame, payments: DataFrame, own: Mapping[str, Column]
) -> DataFrame:
    """Add an array `facts`: an order's `own` numbers or flags, then those about its payments.

    These are the amount, the number of payments, the most installments and a flag per method.
    Whatever an order lacks counts as 0.
    """
    about_payments = [
        safe_log1p(F.sum("payment_value")),
        safe_log1p(count("*")),
        safe_log1p(F.max("payment_installments")),
        *(
            expr(f"max(double(payment_type = '{method}'))")
            for method in PAYMENT_METHODS
        ),
    ]
    paid = payments.groupBy("order_id").agg(array(*about_payments).alias("facts"))
    payment_facts = coalesce("facts", array_repeat(lit(0.0), len(about_payments)))
    own_facts = array(*(zeroifnull(value.cast("double")) for value in own.values()))
    described = orders.join(paid, "order_id", "left")
    return described.withColumn("facts", concat(own_facts, payment_facts))


def features() -> Column:
    """The `facts` as the vector that a learner takes."""
    return array_to_vector(col("facts")).alias("features")


def linear_score(model: LinearRegressionModel | LogisticRegressionModel) -> Column:
    """A fitted model's weighted sum of the `facts`, as plain arithmetic that ships no model."""
    terms = (
        f"{weight:e} * facts[{index}]"
        for index, weight in enumerate(model.coefficients)
    )
    return expr(" + ".join([f"{model.intercept:e}", *terms]))


def safe_log1p(number: Column) -> Column:
    """ln(1 + x), with 0 for null and negative x, so that a few huge values do not dominate."""
    return log1p(greatest(number.cast("double"), lit(0.0)))
