"""DataFrame and column helpers shared by the operators. None of them runs Python on executors."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, crc32, lit, struct, transform

from orderloom.session import SETTINGS_LOCK, settings
from orderloom.sources.folders import Location, create_scratch_folder

SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(
    df: DataFrame, location: str | Location, options: dict | None = None
) -> DataFrame:
    """Write `df` to a shared scratch folder and read it back. A string `location` names a new folder.

    The table survives executor loss, so the upstream shuffle files are cleaned up immediately.
    """
    spark = df.sparkSession
    folder = (
        create_scratch_folder(spark, location)
        if isinstance(location, str)
        else location
    )
    path = (folder / "rows").path
    with SETTINGS_LOCK, settings(spark, SHUFFLE_CLEANUP_CONF):
        df.write.options(**{"compression": "zstd", **(options or {})}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def column(name: str) -> Column:
    """Return the column with exactly this name, even if the name contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def passthrough_struct(
    column_names: Iterable[str], result_names: Iterable[str]
) -> Column:
    """Pack the columns no result replaces into a `row` struct, isolated from temporary columns."""
    replaced = {name.lower() for name in result_names}
    return struct(
        *(column(name) for name in column_names if name.lower() not in replaced)
    ).alias("row")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of a struct as a column, computing the struct once."""
    field_names = df.select(struct_col).schema[0].dataType.names
    nested_df = df.select(
        passthrough_struct(df.columns, field_names), struct_col.alias("result")
    )
    return nested_df.select("row.*", "result.*")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row for `func`. In a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def is_in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string, modulo `num_folds`, is `fold`. False for null."""
    checksum = crc32(col("doc_id").cast("string").cast("binary"))
    return (checksum % num_folds).eqNullSafe(fold)
