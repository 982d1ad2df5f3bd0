"""Review reports: scores by delivery delay and over time, answer times and top words per score."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    explode,
    expr,
    isnotnull,
    unix_date,
    when,
)

from orderloom.functions.measures import (
    IS_LOW_SCORE,
    IS_RATED,
    days_late,
    mean_score,
    seconds_between,
)
from orderloom.functions.text import review_text, words
from orderloom.operators.ranking import exact_percentiles, top_n_per_group
from orderloom.sources.dataset import Dataset
from orderloom.tables import ORDERS, REVIEWS

ROLLING_DAYS = 30
TOP_WORDS = 20
MIN_WORD_LENGTH = 4


def score_by_delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average review scores by delivery delay band, with and without zero-filled missing scores."""
    dataset = Dataset(spark, data_dir)
    delay_days = days_late()
    delay_band = (
        when(delay_days.isNull(), "undelivered")
        .when(delay_days <= 0, "on_time")
        .when(delay_days <= 3, "late_1_3")
        .when(delay_days <= 7, "late_4_7")
        .otherwise("late_8_plus")
    )
    rated_count = expr(f"sum(IF({IS_RATED}, count, 0))")
    rated_score_sum = expr(f"sum(IF({IS_RATED}, count * review_score, 0))")
    return (
        dataset.stored(REVIEWS)
        .groupBy("order_id", "review_score")
        .count()
        .join(
            dataset.stored(ORDERS).select("order_id", delay_band.alias("delay_band")),
            "order_id",
        )
        .groupBy("delay_band")
        .agg(
            F.sum("count").alias("reviews"),
            mean_score(expr("sum(count * review_score)"), F.sum("count")).alias(
                "average_score"
            ),
            rated_count.alias("rated_reviews"),
            mean_score(rated_score_sum, rated_count).alias("average_rated_score"),
            expr(f"sum(IF({IS_LOW_SCORE}, count, 0))").alias("low_reviews"),
        )
    )


def rolling_review_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling 30-calendar-day and cumulative mean score for each review date.

    The windows run over daily totals, so they see one row per day regardless of review volume.
    """
    daily_totals = (
        Dataset(spark, data_dir)
        .stored(REVIEWS)
        .groupBy("review_creation_date")
        .agg(count("*").alias("reviews"), F.sum("review_score").alias("points"))
    )
    cumulative_window = Window.orderBy(unix_date("review_creation_date"))
    rolling_window = cumulative_window.rangeBetween(1 - ROLLING_DAYS, 0)

    def mean_over(window: WindowSpec) -> Column:
        return mean_score(F.sum("points").over(window), F.sum("reviews").over(window))

    return daily_totals.select(
        "review_creation_date",
        "reviews",
        F.sum("reviews").over(rolling_window).alias("reviews_30d"),
        mean_over(rolling_window).alias("average_30d"),
        mean_over(cumulative_window).alias("average_to_date"),
    )


def review_answer_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and 90th percentile of review answer time in seconds, per score.

    Answer time is measured from the start of the creation date. If some scores arrive later than
    others, the mean score of the last few days is biased.
    """
    answer_times = (
        Dataset(spark, data_dir)
        .stored(REVIEWS)
        .withColumn("created", col("review_creation_date").cast("timestamp_ntz"))
        .withColumn("seconds", seconds_between("created", "review_answer_timestamp"))
        .filter(isnotnull("seconds"))
    )
    percentiles = {"median_seconds": 50, "p90_seconds": 90}
    stats_by_score = exact_percentiles(
        answer_times, ["review_score"], "seconds", percentiles
    )
    return stats_by_score.selectExpr("review_score", "count AS answered", *percentiles)


def review_words_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 words of four or more letters for each score, ranked by review count."""
    distinct_words = array_distinct(words(review_text(), MIN_WORD_LENGTH))
    word_counts = (
        Dataset(spark, data_dir)
        .stored(REVIEWS)
        .select("review_score", explode(distinct_words).alias("word"))
        .groupBy("review_score", "word")
        .agg(count("*").alias("reviews"))
    )
    return top_n_per_group(word_counts, ["review_score"], "word", "reviews", TOP_WORDS)
