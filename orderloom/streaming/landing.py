"""Ingest incoming CSV files into landing tables and quarantine unreadable files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.cleaning import nullify_missing_tokens
from orderloom.operators.profile import union_per_entity
from orderloom.session import cached, run_concurrently
from orderloom.sources.csv_records import build_line_chunks
from orderloom.sources.dataset import INBOX_SCHEMA, Dataset
from orderloom.sources.folders import Location, create_scratch_folder
from orderloom.sources.inbox import (
    IS_READABLE,
    read_delivered_lines,
    file_verdicts,
    get_readable_records,
    split_delivered_files,
    split_files,
)
from orderloom.sources.parquet_table import ParquetTable
from orderloom.streaming.replay import replay
from orderloom.streaming.runner import MicroBatch, StreamOptions, start
from orderloom.tables import TABLES, Table


class LandingZone:
    """Directory of per-entity landing tables, file validation results and quarantined files."""

    def __init__(self, root: Location):
        self.root = root
        self.set_aside = ParquetTable(
            root / "set_aside", f"{INBOX_SCHEMA}, reason string"
        )
        self.verdicts = ParquetTable(
            root / "verdicts",
            "file_id bigint, entity string, verdict string, last_chunk int",
        )

    def landed(self, table: Table) -> ParquetTable:
        """Return an entity's landing table: string fields (null if missing) and source file IDs."""
        fields_ddl = ", ".join(f"{name} string" for name in table.columns)
        schema = (
            f"file_id bigint, delivery_id bigint, record_number bigint, {fields_ddl}"
        )
        return ParquetTable(self.root / table.name, schema)

    def start(self, files_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Ingest each readable file exactly once from a stream with one row per file."""
        return start(files_df, self._land_rows, options)

    def watch(self, deliveries: Location, options: StreamOptions) -> StreamingQuery:
        """Ingest a directory's `<delivery_id>/<entity>.csv` files, splitting each across tasks.

        Each readable file is ingested exactly once. An unreadable file is left in place, so its
        quarantine record has no content. Spark streams skip zero-byte files; `csv_file_check`
        reports them.
        """
        lines_df = read_delivered_lines(deliveries.spark.readStream, deliveries.path)
        return start(build_line_chunks(lines_df), self._land_lines, options)

    def summary(self) -> DataFrame:
        """Count files by verdict, landed records and distinct orders for each entity with files."""
        file_counts_df = (
            self.verdicts.read()
            .groupBy("entity")
            .agg(
                count("*").alias("files"),
                expr(f"count_if(NOT {IS_READABLE}) AS unreadable_files"),
                expr("count_if(verdict = 'header_only') AS empty_files"),
            )
        )
        count_exprs = (
            "count(*) AS records_landed",
            "count(DISTINCT order_id) AS distinct_orders",
        )
        record_counts_df = union_per_entity(
            lambda table: self.landed(table).read().selectExpr(*count_exprs)
        )
        return file_counts_df.join(record_counts_df, "entity")

    def _land_rows(self, batch: MicroBatch) -> None:
        with cached(split_files(batch.rows)) as chunks_df:
            self._land(batch.rows, chunks_df, batch.name)

    def _land_lines(self, batch: MicroBatch) -> None:
        chunks_df = split_delivered_files(batch.rows)
        files_df = chunks_df.filter("chunk = 0").withColumn(
            "content", lit(None).cast("string")
        )
        self._land(files_df, chunks_df, batch.name)

    def _land(self, files_df: DataFrame, chunks_df: DataFrame, batch_name: str) -> None:
        self.verdicts.append(file_verdicts(chunks_df), batch_name)
        verdicts_df = self.verdicts.read_batches([batch_name])
        reasons_df = verdicts_df.filter(f"NOT {IS_READABLE}").selectExpr(
            "file_id", "verdict reason"
        )
        outputs = {
            self.set_aside: files_df.join(reasons_df, "file_id").select(
                self.set_aside.columns
            )
        }
        for table in TABLES:
            records_df = get_readable_records(chunks_df, verdicts_df, table)
            outputs[self.landed(table)] = nullify_missing_tokens(records_df, table)
        run_concurrently(
            self.root.spark,
            lambda target: target.append(outputs[target], batch_name),
            outputs,
        )
        for output_table in (self.verdicts, *outputs):
            output_table.compact()


def stream_inbox_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream inbox files into landing tables, across restarts, and return an ingestion summary."""
    zone = LandingZone(create_scratch_folder(spark, "landing"))
    dataset = Dataset(spark, data_dir)
    if dataset.deliveries.exists():
        zone.watch(
            dataset.deliveries, StreamOptions((zone.root / "progress").path)
        ).awaitTermination()
    else:
        replay(zone.start, dataset.inbox())
    return zone.summary()
