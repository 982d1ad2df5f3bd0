"""Access to the directory of Parquet tables that a named job takes as input."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderloom.operators.cleaning import TIMES_RECOVERED, recover_times
from orderloom.sources.csv_files import CSV_FAULT, renumber_records, read_csv
from orderloom.sources.csv_records import (
    UnreadableExport,
    build_line_chunks,
    list_source_files,
)
from orderloom.sources.folders import Location, materialize, create_scratch_folder
from orderloom.sources.inbox import (
    read_delivered_lines,
    split_delivered_files,
    split_files,
)
from orderloom.sources.store import ParquetStore
from orderloom.tables import ORDERS, TABLES, Table

INBOX_SCHEMA = "file_id bigint, delivery_id bigint, entity string, content string"


class Dataset:
    """An input data directory. A job requires only the tables it reads and never modifies them.

    `stored_<table>.parquet`  typed rows from previous loads
    `export_<table>.parquet`  the next export, as raw string fields with their `row_pos`
    `resent_<table>.parquet`  a later, unvalidated export with corrections; higher `row_pos` is newer
    `inbox_files.parquet`     the full content of delivered CSV files; alternatively, the files
                              themselves at `deliveries/<delivery_id>/<table>.csv`

    The root of a `ParquetStore` is also a valid data directory, and provides the stored tables.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Location(spark, path)
        self.deliveries = self.folder / "deliveries"
        self._store = ParquetStore(spark, path)

    def stored(self, table: Table) -> DataFrame:
        if self._is_store(table):
            return self._store.read(table)
        return self._read(f"stored_{table.name}", table.schema)

    def export(self, table: Table) -> DataFrame:
        return self._read(f"export_{table.name}", table.raw_schema)

    def resent(self, table: Table) -> DataFrame:
        return self._read(f"resent_{table.name}", table.raw_schema)

    def inbox(self) -> DataFrame:
        return self._read("inbox_files", INBOX_SCHEMA)

    def delivered_chunks(self, tables: Sequence[Table] = TABLES) -> DataFrame:
        """Split the delivered files for `tables` into record chunks, materialized for reuse."""
        entity_filter = col("entity").isin([table.name for table in tables])
        if not self.deliveries.exists():
            return materialize(
                split_files(self.inbox().filter(entity_filter)), "csv-records"
            )
        lines_df = read_delivered_lines(self.spark.read, self.deliveries.path)
        file_names = [f"{table.name}.csv" for table in tables]
        chunks_df = build_line_chunks(
            lines_df.filter(col("_metadata.file_name").isin(file_names))
        )
        chunks_df = materialize(chunks_df, "csv-chunks")
        return split_delivered_files(chunks_df, list_source_files(lines_df)).filter(
            entity_filter
        )

    def clone_store(self) -> ParquetStore:
        """Create a writable shallow clone of the stored tables that shares their data files."""
        base_paths = {table: self._stored_paths(table) for table in TABLES}
        return ParquetStore(
            self.spark, create_scratch_folder(self.spark, "store").path, base_paths
        )

    def import_csv(
        self, path: str, table: Table, role: str, time_patterns: Sequence[str] = ()
    ) -> None:
        """Import CSV files as the `export` or `resent` table, which must not already exist.

        Invalid numbers are kept for downstream validation to report. A record with extra fields
        cannot be stored without data loss, so it raises `UnreadableExport`.
        """
        records_df = renumber_records(read_csv(self.spark, path, table))
        if not records_df.filter(col(CSV_FAULT) == "long_record").isEmpty():
            raise UnreadableExport("long_record", path)
        records_df = recover_times(records_df, table, time_patterns)
        records_df.drop(CSV_FAULT, TIMES_RECOVERED).write.parquet(
            self._path(f"{role}_{table.name}")
        )

    def _stored_paths(self, table: Table) -> list[str]:
        if self._is_store(table):
            return self._store.table(table).paths()
        return [self._path(f"stored_{table.name}")]

    def _is_store(self, table: Table) -> bool:
        has_snapshot = Location(self.spark, self._path(f"stored_{table.name}")).exists()
        return not has_snapshot and self._store.table(ORDERS).root.exists()

    def _path(self, name: str) -> str:
        return (self.folder / f"{name}.parquet").path

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))
