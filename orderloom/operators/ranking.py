"""Top-N rankings and exact percentiles that never sort a whole group in one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    explode,
    expr,
    lit,
    row_number,
    shiftright,
    when,
)

from orderloom.sources.folders import materialize

BUCKET_BITS = 14
MAX_BROADCAST_RANKS = 500_000


def top_n_by_count(
    rows: DataFrame, label_col: str, count: str, places: int
) -> DataFrame:
    """Return the most frequent labels with row counts named `count`; ties go to the lower label."""
    counts_df = rows.groupBy(label_col).agg(F.count("*").alias(count))
    return counts_df.orderBy(desc(count), label_col).limit(places)


def top_n_per_group(
    counts_df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    count: str,
    places: int,
) -> DataFrame:
    """Return the highest counts per group with their rank (`place`); ties go to the lower label.

    Spark applies the limit in every task before the shuffle, so groups may be of any size.
    """
    rank_window = Window.partitionBy(*group_cols).orderBy(desc(count), label_col)
    return counts_df.withColumn("place", row_number().over(rank_window)).filter(
        col("place") <= places
    )


def exact_percentiles(
    rows: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Compute each group's `count`, `total` and nearest-rank percentiles of a non-null bigint column.

    The first pass builds a coarse histogram to locate the bucket of each target rank. The second
    pass counts individual values in those buckets only. Unless there are too many groups to
    broadcast, both passes shuffle only counts. Intended for values of moderate range, like durations.
    """
    bucketed_df = rows.select(
        *group_cols, value_col, shiftright(value_col, BUCKET_BITS).alias("bucket")
    )
    group_window = Window.partitionBy(*group_cols)
    histogram_df = (
        bucketed_df.groupBy(*group_cols, "bucket")
        .agg(
            F.count("*").alias("n"),
            F.sum(col(value_col).cast("decimal(28,0)")).alias("total"),
        )
        .withColumns(
            {
                "count": F.sum("n").over(group_window),
                "total": F.sum("total").over(group_window),
                "below": F.sum("n").over(group_window.orderBy("bucket")) - col("n"),
            }
        )
    )
    target_buckets = (
        histogram_df.withColumn("percent", explode(lit(list(percentiles.values()))))
        .withColumn("rank", expr("(count * percent + 99) div 100 - below"))
        .filter(col("rank").between(1, col("n")))
        .drop("n", "below")
    )
    target_buckets = materialize(target_buckets, "percentile-buckets")
    if target_buckets.count() <= MAX_BROADCAST_RANKS:
        target_buckets = broadcast(target_buckets)
    cumulative_window = Window.partitionBy(*group_cols, "percent").orderBy(value_col)
    at_or_above_rank = (
        bucketed_df.join(target_buckets, [*group_cols, "bucket"])
        .groupBy(*group_cols, "count", "total", "percent", "rank", value_col)
        .agg(F.count("*").alias("n"))
        .withColumn("reached", F.sum("n").over(cumulative_window))
        .filter(col("reached") >= col("rank"))
    )
    return at_or_above_rank.groupBy(*group_cols, "count", "total").agg(
        *(
            F.min(when(col("percent") == percent, col(value_col))).alias(name)
            for name, percent in percentiles.items()
        )
    )
