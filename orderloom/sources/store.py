"""Storage for the orders, payments and reviews tables that load jobs append to."""

import json
from collections.abc import Mapping, Sequence
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.folders import Location
from orderloom.sources.parquet_table import ParquetTable
from orderloom.tables import TABLES, Field, Table

_AUDIT_FILE = "_audit.json"


class Store(Protocol):
    """Interface that the target of a strict load must implement."""

    spark: SparkSession

    def read(self, table: Table) -> DataFrame:
        """Return the committed rows, or an empty DataFrame if the table does not exist yet."""

    def stage(self, table: Table, df: DataFrame) -> Any:
        """Write rows to a staging area hidden from readers and return a handle for `commit`."""

    def commit(self, table: Table, staged: Any, run_id: str, audit: Mapping) -> None:
        """Atomically append the staged rows and write the run's audit record."""

    def committed(self, table: Table, run_id: str) -> dict | None:
        """Return the run's audit record, or None if the run has not committed."""


class ParquetStore:
    """Parquet-backed store with one subdirectory per table, created on the first append.

    With `base`, the store is a writable clone of existing Parquet tables, which are never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: Mapping[Table, Sequence[str]] | None = None,
    ):
        self.spark = spark
        self.root = Location(spark, root)
        self._base = base or {}

    def table(self, table: Table) -> ParquetTable:
        return ParquetTable(
            self.root / table.name, table.schema, self._base.get(table, ())
        )

    def side_table(self, name: str, schema: str) -> ParquetTable:
        """Return an auxiliary table in the store, such as a quarantine or summary table."""
        return ParquetTable(self.root / name, schema)

    def quarantine(self, table: Table) -> ParquetTable:
        """Return the quarantine table, which holds rejected raw records and their `reason`."""
        return self.side_table(
            f"quarantined_{table.name}", f"{table.raw_schema}, reason string"
        )

    def read(self, table: Table) -> DataFrame:
        return self.table(table).read()

    def stage(self, table: Table, df: DataFrame) -> Location:
        return self.table(table).stage(df)

    def commit(
        self, table: Table, staged: Location, run_id: str, audit: Mapping
    ) -> None:
        (staged / _AUDIT_FILE).write_text(json.dumps(audit))
        self.table(table).publish(staged, run_id)

    def committed(self, table: Table, run_id: str) -> dict | None:
        batch_dir = self.table(table).find(run_id)
        return json.loads((batch_dir / _AUDIT_FILE).read_text()) if batch_dir else None

    def register(self, database: str) -> None:
        """Register the tables and their constraints in a catalog database; rerun after changes."""
        if self._base:
            raise ValueError(
                "a clone's rows lie in two places, which a catalog table cannot name"
            )
        # Use a separate database location so that dropping the database cannot delete table data.
        database_location = _quote_location(self.root / "_database")
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION {database_location}"
        )
        for table in TABLES:
            qualified_name = f"`{database}`.{table.name}"
            self.table(table).gather()
            table_location = _quote_location(self.table(table).current_folder().make())
            properties = ", ".join(
                f"'{key}' = '{value}'"
                for key, value in _constraint_properties(table).items()
            )
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {qualified_name} ({', '.join(map(_column_ddl, table.fields))}) "
                f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION {table_location} "
                f"TBLPROPERTIES ({properties})"
            )
            self.spark.sql(
                f"ALTER TABLE {qualified_name} SET LOCATION {table_location}"
            )


def _column_ddl(field: Field) -> str:
    data_type = f"varchar({field.max_chars})" if field.max_chars else field.data_type
    return f"{field.name} {data_type}{' NOT NULL' if field.required else ''}"


def _constraint_properties(table: Table) -> dict[str, str]:
    """Return table properties for the constraints that Parquet table DDL cannot persist."""
    properties = {
        "primary_key": ",".join(table.key),
        "required": ",".join(table.required_columns),
    }
    if table.parent:
        properties |= {f"parent.{name}": table.parent.name for name in table.parent.key}
    return properties | {
        f"max_bytes.{f.name}": str(f.max_bytes) for f in table.fields if f.max_bytes
    }


def _quote_location(location: Location) -> str:
    return "'" + location.qualified().replace("\\", "\\\\").replace("'", "\\'") + "'"
