"""Split CSV files of any size into records in parallel, with a single scan of the files.

A task cannot know whether its first line is inside a quoted field. Consecutive lines are therefore
materialized as chunks, each with its end quote state for both possible start states. A window over
these summaries resolves the actual states, so only the tails of cross-chunk records are shuffled.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    first,
    is_valid_utf8,
    lag,
    last,
    lit,
    nullif,
    octet_length,
    sort_array,
    struct,
    when,
)

from orderloom.functions import csv_text
from orderloom.sources.folders import materialize

CHUNK = ["file", "split", "part"]
CHUNK_LINES = 10_000
MAX_BROADCAST_BYTES = 64 << 20


class UnreadableExport(Exception):
    """File-level error with a `fault`: absent, bad_encoding, no_header, open_quote or bad_header."""

    def __init__(self, fault: str, path: str):
        super().__init__(f"{fault}: {path}")
        self.fault = fault


def build_line_chunks(lines_df: DataFrame) -> DataFrame:
    """Concatenate the lines of an LF-delimited text source into chunks with summary columns.

    Each line is prefixed with LF, so concatenating the chunks' `text` reconstructs the file.
    """
    max_lines = CHUNK_LINES

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_part = 0
        for batch in batches:
            end_offsets = {*range(max_lines, len(batch), max_lines)}
            for col_name in ("file", "split"):
                end_offsets.update(
                    pc.run_end_encode(batch[col_name]).run_ends.to_pylist()
                )
            offsets = [0, *sorted(end_offsets)]
            texts = pc.binary_join(
                pa.ListArray.from_arrays(offsets, batch["text"]), b"\n"
            )
            chunk_keys = batch.select(["file", "split"]).take(offsets[:-1])
            part_ids = pa.array(
                range(next_part, next_part + len(end_offsets)), pa.int64()
            )
            yield chunk_keys.append_column("part", part_ids).append_column(
                "text", texts
            )
            next_part += len(end_offsets)

    keyed_lines_df = lines_df.selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS split",
        "binary(value) AS text",
    )
    chunks_df = keyed_lines_df.mapInArrow(
        concat_lines, "file string, split long, part long, text binary"
    )
    text = col("text")
    text_in_quote = concat(lit('"'), "text")
    return chunks_df.withColumn("text", expr(r"'\n' || string(text)")).withColumns(
        {
            "is_utf8": is_valid_utf8(text),
            "first_record": nullif(csv_text.first_record(text), lit("")),
            "opens": text.contains('"') & csv_text.ends_in_quoted_field(text),
            "stays_open": ~text.contains('"')
            | csv_text.ends_in_quoted_field(text_in_quote),
            "head_bytes": octet_length(csv_text.first_record(text_in_quote)) - 1,
            "bytes": octet_length(text),
        }
    )


def list_source_files(lines_df: DataFrame) -> DataFrame:
    """Return each `file` of a text source from Spark's file index, including empty files."""
    spark = lines_df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        lines_df._jdf.inputFiles()
    )
    encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    paths_df = DataFrame(
        spark._jsparkSession.createDataset(paths, encoder).toDF(), spark
    )
    return paths_df.selectExpr("regexp_replace(value, '^([^/]*):///', '$1:/') AS file")


def build_record_chunks(
    chunks_df: DataFrame, files_df: DataFrame | None = None, fault: Column | None = None
) -> DataFrame:
    """Return each chunk's data `records`, along with its file's `header` and `open_quote`.

    `chunks_df` is the materialized output of `build_line_chunks`. A record belongs to the chunk in
    which it starts, and a file with no records has a null header. `fault` is an expression over
    `header`, `open_quote` and `is_utf8`. If it is non-null for any chunk or any file in `files_df`,
    this raises `UnreadableExport`.
    """
    states_df = _compute_chunk_states(chunks_df, files_df)
    fault = lit(None).cast("string") if fault is None else fault
    [(first_error, estimated_bytes, continuation_count)] = states_df.agg(
        F.min(when(fault.isNotNull(), struct(fault, "file"))),
        expr("sum(64 + octet_length(file) + octet_length(concat_ws(',', header)))"),
        count("owner"),
    ).collect()
    if first_error:
        raise UnreadableExport(*first_error)
    states_df = (
        broadcast(states_df)
        if (estimated_bytes or 0) <= MAX_BROADCAST_BYTES
        else states_df
    )
    joined_df = chunks_df.select(*CHUNK, "text", "head_bytes").join(states_df, CHUNK)
    aligned_df = (
        _reassemble_split_records(joined_df) if continuation_count else joined_df
    )
    data_records = when(col("may_hold_header"), csv_text.drop_header("records"))
    return aligned_df.withColumn("records", csv_text.split_records("text")).select(
        *CHUNK,
        "header",
        "open_quote",
        data_records.otherwise(col("records")).alias("records"),
    )


def _reassemble_split_records(chunks_df: DataFrame) -> DataFrame:
    """Move the head of each chunk that starts mid-record to the end of its `owner` chunk."""
    head = expr(
        "struct(split, part, string(substr(binary(text), 1, head_bytes)) AS text)"
    )
    tails_df = (
        chunks_df.filter("owner IS NOT NULL AND NOT open_quote")
        .groupBy("file", "owner")
        .agg(array_join(sort_array(collect_list(head))["text"], "").alias("tail"))
        .select("file", "owner.*", "tail")
    )
    remainder_sql = (
        "IF(owner IS NULL, text, string(substr(binary(text), head_bytes + 1)))"
    )
    joined_df = chunks_df.join(materialize(tails_df, "record-tails"), CHUNK, "left")
    return joined_df.withColumn("text", expr(f"{remainder_sql} || nvl(tail, '')"))


def _compute_chunk_states(
    chunks_df: DataFrame, files_df: DataFrame | None
) -> DataFrame:
    """Compute each chunk's parser state, along with its file's `header` names and `open_quote`.

    For a chunk that starts mid-record, `owner` is the chunk in which that record starts. Each file
    in `files_df` gets an extra row with no chunk, and a file with no records has a null header.
    """
    summaries_df = chunks_df.drop("text")
    if files_df is not None:
        summaries_df = summaries_df.unionByName(files_df, allowMissingColumns=True)
    file_window = Window.partitionBy("file").orderBy("split", "part")
    running_window, preceding_window, full_window = (
        file_window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, -1, Window.unboundedFollowing)
    )
    # A chunk preserves, toggles or resets the quote state, so the state at any point follows from
    # the last reset and the parity of the toggles.
    last_reset = last(
        expr("IF(opens = stays_open, opens != flipped, NULL)"), True
    ).over(running_window)
    owner_key = expr(
        "IF(starts_open AND head_bytes = bytes, NULL, struct(split, part))"
    )
    toggle_count = expr("count_if(opens AND NOT stays_open)").over(running_window)
    return (
        summaries_df.withColumn("flipped", toggle_count % 2 == 1)
        .withColumn("ends_open", coalesce(last_reset, lit(False)) != col("flipped"))
        .withColumn("starts_open", lag("ends_open", default=False).over(file_window))
        .select(
            *CHUNK,
            "is_utf8",
            when(
                col("starts_open"), last(owner_key, True).over(preceding_window)
            ).alias("owner"),
            (count("first_record").over(preceding_window) == 0).alias(
                "may_hold_header"
            ),
            first("first_record", True).over(full_window).alias("header"),
            last("ends_open").over(full_window).alias("open_quote"),
        )
        .withColumn("header", csv_text.parse_header("array(header)"))
    )
