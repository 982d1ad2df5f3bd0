"""Data profiling helpers: record previews and per-column metrics computed in a single pass."""

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, lit, struct

from orderloom.session import union_all
from orderloom.tables import ROW_POS, TABLES, Field, Table

HEAD_ROWS = 5


def get_first_records(df: DataFrame) -> DataFrame:
    """Return the five records with the lowest `row_pos`."""
    return df.orderBy(ROW_POS).limit(HEAD_ROWS)


def aggregate_per_column(
    df: DataFrame,
    fields: Iterable[Field],
    metrics_fn: Callable[[Field], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per field with its `column_name` and named aggregates, even for empty input."""
    metrics_by_column = {field.name: metrics_fn(field) for field in fields}
    metric_structs = (
        struct(lit(name), *metrics.values())
        for name, metrics in metrics_by_column.items()
    )
    result_df = df.agg(array(*metric_structs).alias("columns")).select(
        inline("columns")
    )
    return result_df.toDF("column_name", *next(iter(metrics_by_column.values())))


def union_per_entity(
    build_fn: Callable[[Table], DataFrame], tables: Iterable[Table] = TABLES
) -> DataFrame:
    """Union the results of `build_fn` for each table, adding a leading `entity` column."""
    return union_all(
        build_fn(table).selectExpr(f"'{table.name}' AS entity", "*") for table in tables
    )
