"""Read and write a table's export as CSV files with headers.

Spark's CSV source applies one header to all files, does not report files that are empty or
truncated inside a quoted field, and cannot split files with multiline fields. Files are therefore
read as lines and assembled into records by `csv_records`, in the same way regardless of file size.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, isnotnull, isnull, lit, size, struct, when

from orderloom.functions import csv_text
from orderloom.operators.cleaning import has_bad_number
from orderloom.operators.running import BLOCK, sum_preceding, with_running_aggregates
from orderloom.sources.csv_records import (
    UnreadableExport,
    build_line_chunks,
    list_source_files,
    build_record_chunks,
)
from orderloom.sources.folders import materialize
from orderloom.tables import ROW_POS, Table

CSV_FAULT = "csv_fault"
RECORD_FAULTS = ("long_record", "bad_number")
CHUNKS_PER_BLOCK = 32
RECORDS_PER_FILE = 250_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "charToEscapeQuoteEscaping": '"',
}


def write_csv(records: DataFrame, path: str) -> None:
    """Write records losslessly to a new directory of CSV files with headers and a row limit."""
    records.write.options(
        **_CSV_OPTIONS,
        quoteAll=True,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampNTZFormat="yyyy-MM-dd HH:mm:ss",
        maxRecordsPerFile=RECORDS_PER_FILE,
    ).csv(path)


def read_csv(
    spark: SparkSession, path: str, table: Table, numbered: bool = False
) -> DataFrame:
    """Read a CSV file, directory or glob as raw string columns, plus `row_pos` and `csv_fault`.

    Each file's columns are mapped by its own header. `row_pos` orders records by file name and then
    by position in the file; if `numbered`, it is read from a column in the files. `csv_fault` is
    null, `long_record` or `bad_number`. Raises `UnreadableExport` for file-level errors.
    """
    position_column = [ROW_POS] if numbered else []
    allowed_columns = position_column + table.columns
    required_columns = position_column + table.required_columns
    file_fault = (
        when(~col("is_utf8"), "bad_encoding")
        .when(isnull("header"), "no_header")
        .when(col("open_quote"), "open_quote")
        .when(
            csv_text.is_invalid_header("header", allowed_columns, required_columns),
            "bad_header",
        )
    )
    lines = _read_lines(spark, path)
    chunks = materialize(build_line_chunks(lines), "csv-chunks")
    chunks = build_record_chunks(chunks, list_source_files(lines), file_fault)
    records = csv_text.map_records_to_columns(chunks, allowed_columns)

    source_position = struct("file", "split", "part", "number")
    position = col(ROW_POS).try_cast("bigint") if numbered else source_position
    record_fault = when(size("fields") > size("header"), "long_record")
    record_fault = record_fault.when(
        has_bad_number(table.fields) | position.isNull(), "bad_number"
    )
    non_null_records = records.filter(isnotnull("record"))
    return non_null_records.select(
        position.alias(ROW_POS), *table.columns, record_fault.alias(CSV_FAULT)
    )


def renumber_records(records: DataFrame) -> DataFrame:
    """Replace the `row_pos` of records from unnumbered files with consecutive numbers from 1."""
    position = col(ROW_POS)
    block = struct(
        position.file, position.split, floor(position.part / CHUNKS_PER_BLOCK)
    )
    running_counts = with_running_aggregates(
        records.withColumn(BLOCK, block), [], ROW_POS, earlier=sum_preceding(lit(1))
    )
    return running_counts.withColumn(ROW_POS, col("earlier") + 1).select(
        records.columns
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.text(path, lineSep="\n")
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise UnreadableExport("absent", path) from error
        raise
