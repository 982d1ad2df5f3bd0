"""Parse delivered CSV files, stored either in directories or as table rows with their `content`.

Each file is validated independently, and an unreadable file yields no records. File sizes are
heavily skewed, so records are distributed in bounded chunks before any field is parsed.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    bool_or,
    col,
    count,
    count_if,
    element_at,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    regexp_replace,
    row_number,
    sequence,
    split,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.streaming import DataStreamReader

from orderloom.functions import csv_text
from orderloom.operators.cleaning import any_of, has_bad_number
from orderloom.sources.csv_records import CHUNK, build_record_chunks
from orderloom.sources.folders import as_glob, materialize
from orderloom.tables import TABLES, Table

CHUNK_RECORDS = 2_000
IS_READABLE = "verdict IN ('ok', 'header_only')"

_NUMBER_FIELDS = [
    field for table in TABLES for field in table.fields if field.is_number
]


def read_delivered_lines(
    reader: DataFrameReader | DataStreamReader, root: str
) -> DataFrame:
    """Read the lines of every `<root>/<delivery_id>/<entity>.csv`, in batch or streaming mode."""
    return reader.text(f"{as_glob(root)}/*/*.csv", lineSep="\n")


def split_delivered_files(
    chunks_df: DataFrame, files_df: DataFrame | None = None
) -> DataFrame:
    """Build the same output as `split_files` from materialized line chunks and a file listing."""
    records_df = build_record_chunks(chunks_df)
    if files_df is not None:
        empty_files_df = files_df.join(
            chunks_df.select("file").distinct(), "file", "left_anti"
        )
        records_df = records_df.unionByName(empty_files_df, allowMissingColumns=True)
    records_df = materialize(
        records_df.withColumn("size", zeroifnull(array_size("records"))), "csv-records"
    )
    file_window = Window.partitionBy("file").orderBy("split", "part")
    chunk_key = struct(*CHUNK).alias("place")
    offsets_df = records_df.select(
        chunk_key,
        (row_number().over(file_window) - 1).alias("chunk"),
        (F.sum("size").over(file_window) - col("size")).alias("records_before"),
    )
    table_names = [table.name for table in TABLES]
    path_parts = split("file", "/")
    delivery_id = element_at(path_parts, -2).try_cast("bigint")
    entity = regexp_replace(element_at(path_parts, -1), r"\.csv$", "")
    matched_df = records_df.filter(
        delivery_id.isNotNull() & entity.isin(table_names)
    ).select("*", chunk_key)
    return matched_df.join(offsets_df, "place").select(
        (
            delivery_id * len(table_names) + array_position(lit(table_names), entity)
        ).alias("file_id"),
        delivery_id.alias("delivery_id"),
        entity.alias("entity"),
        *("header", "open_quote", "chunk", "records", "records_before"),
    )


def split_files(files_df: DataFrame) -> DataFrame:
    """Split files of a known entity into chunks of `records`; every file has at least `chunk` 0."""
    last_chunk_sql = f"int(greatest(size(records) - 2, 0) div {CHUNK_RECORDS})"
    slice_sql = f"slice(records, 2 + n * {CHUNK_RECORDS}, {CHUNK_RECORDS})"
    # Exploding a single-element array forces the split to run in tasks. Otherwise Spark evaluates
    # it during planning for in-memory data, where concurrent jobs overwrite each other's lambda
    # variables.
    records = explode_outer(array(csv_text.split_records("content")))
    return (
        files_df.filter(col("entity").isin([table.name for table in TABLES]))
        .withColumn("records", records)
        .select(
            "file_id",
            "delivery_id",
            "entity",
            csv_text.parse_header("records").alias("header"),
            csv_text.ends_in_quoted_field(expr("try_element_at(records, -1)")).alias(
                "open_quote"
            ),
            expr(f"transform(sequence(0, {last_chunk_sql}), n -> {slice_sql})").alias(
                "chunks"
            ),
        )
        .select("*", posexplode_outer("chunks").alias("chunk", "records"))
        .drop("chunks")
        .withColumn("records_before", col("chunk").cast("bigint") * CHUNK_RECORDS)
        .repartition("file_id", "chunk")
    )


def file_verdicts(chunks_df: DataFrame) -> DataFrame:
    """Return each file's `verdict` and its counts of header fields, records and short records."""
    has_invalid_header = any_of(
        (col("entity") == table.name)
        & csv_text.is_invalid_header("header", table.columns, table.required_columns)
        for table in TABLES
    )
    records_df = csv_text.map_records_to_columns(
        chunks_df.withColumns(
            {"width": array_size("header"), "bad_header": has_invalid_header}
        ),
        [field.name for field in _NUMBER_FIELDS],
    )
    field_count_diff = array_size("fields") - col("width")
    file_stats_df = records_df.groupBy(
        "file_id", "delivery_id", "entity", "width", "open_quote", "bad_header"
    ).agg(
        F.max("chunk").alias("last_chunk"),
        count("record").alias("records"),
        count_if(field_count_diff < 0).alias("short_records"),
        bool_or(field_count_diff > 0).alias("long_record"),
        bool_or(has_bad_number(_NUMBER_FIELDS)).alias("bad_number"),
    )
    is_parseable = isnotnull("width") & ~col("open_quote")
    return file_stats_df.select(
        "file_id",
        "delivery_id",
        "entity",
        "last_chunk",
        _file_status().alias("verdict"),
        when(is_parseable, col("width")).alias("header_fields"),
        when(is_parseable, col("records")).alias("records"),
        when(is_parseable, col("short_records")).alias("short_records"),
    )


def get_readable_records(
    chunks_df: DataFrame, file_status_df: DataFrame, table: Table
) -> DataFrame:
    """Return raw records from a table's readable files, with a 1-based `record_number` per file."""
    entity_filter = col("entity") == table.name
    unreadable_df = file_status_df.filter(entity_filter & ~expr(IS_READABLE)).select(
        "file_id", explode(sequence(lit(0), "last_chunk")).alias("chunk")
    )
    readable_df = chunks_df.filter(entity_filter).join(
        unreadable_df, ["file_id", "chunk"], "left_anti"
    )
    return (
        csv_text.map_records_to_columns(readable_df, table.columns)
        .filter(isnotnull("record"))
        .selectExpr(
            "file_id",
            "delivery_id",
            "records_before + number + 1 AS record_number",
            *table.columns,
        )
    )


def _file_status() -> Column:
    status = when(isnull("width"), "no_header")
    for error_code in ("open_quote", "bad_header", "long_record", "bad_number"):
        status = status.when(col(error_code), error_code)
    return status.when(col("records") == 0, "header_only").otherwise("ok")
