"""Running aggregates over groups that may be too large for one task.

A plain window sorts a whole group in one task. Here each group is split into consecutive blocks.
One window runs within each block, and a second window, over one summary row per block, computes the
contribution of the other blocks.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from orderloom.operators.skew import HotKeys

BLOCK = "block"


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over the rows of a group that precede, or follow, the current row."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    direction: Callable[[str], Column] = asc

    def over(self, value: Column, group_cols: Sequence[str], order_col: str) -> Column:
        window = Window.partitionBy(*group_cols).orderBy(self.direction(order_col))
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )


def sum_preceding(value: Column) -> RunningAggregate:
    """Return the running sum over preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda in_block, carry: zeroifnull(in_block) + zeroifnull(carry)
    )


def max_preceding(value: Column) -> RunningAggregate:
    """Return the running maximum over preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, greatest)


def min_following(value: Column) -> RunningAggregate:
    """Return the running minimum over following rows; null for the last row."""
    return RunningAggregate(value, F.min, least, desc)


def with_running_aggregates(
    rows: DataFrame, key: Sequence[str], order_col: str, **aggregates: RunningAggregate
) -> DataFrame:
    """Add running aggregates within each key, ordered by `block` and then `order_col`.

    A key whose rows have a null `block` is a single window partition and needs no summary rows.
    """
    block_key = [*key, BLOCK]
    block_summaries = (
        rows.filter(isnotnull(BLOCK))
        .groupBy(*block_key)
        .agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
        )
    )
    carry_exprs = (
        agg.over(col(name), key, BLOCK).alias(name) for name, agg in aggregates.items()
    )
    carry_df = block_summaries.select(*block_key, struct(*carry_exprs).alias("_far"))
    in_block_exprs = {
        name: agg.over(agg.value, block_key, order_col)
        for name, agg in aggregates.items()
    }
    combined_exprs = {
        name: agg.combine(col(name), col("_far")[name])
        for name, agg in aggregates.items()
    }
    return (
        rows.withColumns(in_block_exprs)
        .join(carry_df, block_key, "left")
        .withColumns(combined_exprs)
        .drop("_far")
    )


def with_quantile_blocks(
    rows: DataFrame, order_col: str, num_blocks: int, only: Column | None = None
) -> DataFrame:
    """Add a `block` that splits the rows evenly at quantiles of a non-null numeric column.

    If the `only` condition is given, rows that do not satisfy it get a null `block`.
    """
    only = lit(True) if only is None else only
    probabilities = [i / num_blocks for i in range(num_blocks)]
    boundaries = rows.filter(only).approxQuantile(
        order_col, probabilities, 0.25 / num_blocks
    ) or [0.0]
    bucketizer = Bucketizer(
        splits=[-inf, *sorted(set(boundaries)), inf],
        inputCol=order_col,
        outputCol=BLOCK,
    )
    return bucketizer.transform(rows).withColumn(
        BLOCK, when(only, col(BLOCK).cast("int"))
    )


def with_hot_key_blocks(
    rows: DataFrame, hot_keys: HotKeys, order_col: str
) -> DataFrame:
    """Add a `block` that splits only the hot keys. No quantiles are computed if there are none."""
    if not hot_keys:
        return rows.withColumn(BLOCK, lit(None).cast("int"))
    return with_quantile_blocks(
        rows,
        order_col,
        sum(hot_keys.slices_by_hash.values()),
        only=hot_keys.slices() > 1,
    )
