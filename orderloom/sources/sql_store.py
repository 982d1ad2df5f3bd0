"""A store backed by three tables in a SQL database, accessed over JDBC.

Spark commits JDBC writes per partition. To make a load atomic, executors populate a staging table
in parallel, and a single transaction then copies it to the target table and records the run.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.tables import ORDERS, TABLES, TEXT, TIME, TINYINT, Field, Table

BATCH_ROWS = 5_000
SETTINGS_PREFIX = "spark.orderloom.jdbc"
PASSWORD_ENV_VAR = "ORDERLOOM_JDBC_PASSWORD"
RUNS_TABLE = "load_runs"
STAGING_ATTEMPTS = 3
# Without these properties, the JDBC drivers send a batch one row at a time.
MULTI_ROW_INSERT_OPTIONS = {
    "mysql": {"rewriteBatchedStatements": "true"},
    "postgresql": {"reWriteBatchedInserts": "true"},
}


@dataclass(frozen=True)
class JdbcSettings:
    """JDBC connection details, the concurrent connection limit and table name overrides."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    table_names: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def from_session(cls, spark: SparkSession) -> JdbcSettings | None:
        """Load settings from `spark.orderloom.jdbc.*` and the ORDERLOOM_JDBC_PASSWORD env var."""

        def get_conf(key: str, default: str | None = None) -> str | None:
            return spark.conf.get(f"{SETTINGS_PREFIX}.{key}", default)

        if not get_conf("url"):
            return None
        return cls(
            url=get_conf("url"),
            user=get_conf("user"),
            password=os.environ.get(PASSWORD_ENV_VAR),
            connections=int(get_conf("connections", str(cls.connections))),
            table_names={
                table.name: get_conf(f"table.{table.name}") for table in TABLES
            },
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> JdbcSettings:
        """Use Spark's bundled Derby in memory. Local mode only: other processes cannot reach it."""
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {SETTINGS_PREFIX}.url to a database that all executors reach"
            )
        # Derby would otherwise write its log into the working directory.
        spark._jvm.System.setProperty(
            "derby.stream.error.field", "java.lang.System.err"
        )
        return cls("jdbc:derby:memory:orderloom;create=true", connections=4)

    @property
    def product(self) -> str:
        return self.url.split(":")[1]

    @property
    def login(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        return {name: value for name, value in credentials.items() if value}

    @property
    def write_options(self) -> dict[str, str]:
        """Spark writer options and connection properties for batched multi-row inserts."""
        batch_options = {
            "batchsize": str(BATCH_ROWS),
            "numPartitions": str(self.connections),
        }
        return (
            self.login | batch_options | MULTI_ROW_INSERT_OPTIONS.get(self.product, {})
        )


class SqlStore:
    """The three tables and a log of committed runs, under a common prefix; created if absent."""

    def __init__(self, spark: SparkSession, settings: JdbcSettings, prefix: str = ""):
        self.spark = spark
        self.settings = settings
        self.prefix = prefix
        self._created: list[str] = []
        with self._transaction() as connection:
            stores_uppercase = connection.getMetaData().storesUpperCaseIdentifiers()
        self._as_stored = str.upper if stores_uppercase else str
        runs_ddl = "run_id VARCHAR(200) NOT NULL, entity VARCHAR(20) NOT NULL, audit VARCHAR(4000)"
        self._create_if_absent(
            self._named(RUNS_TABLE), f"{runs_ddl}, PRIMARY KEY (run_id, entity)"
        )
        for table in TABLES:
            ddl = build_table_ddl(table, settings.product, self._named(ORDERS.name))
            self._create_if_absent(self._named(table.name), ddl)

    def read(self, table: Table) -> DataFrame:
        """Read a table over parallel connections, range-partitioned on its first key column."""
        options = {"preferTimestampNTZ": "true", "fetchsize": str(BATCH_ROWS)}
        df = self.spark.read.jdbc(
            self.settings.url,
            self._named(table.name),
            predicates=build_id_range_predicates(
                table.key[0], self.settings.connections
            ),
            properties=self.settings.login | options,
        )
        df = df.toDF(*map(str.lower, df.columns))
        return df.selectExpr(
            *(f"CAST({f.name} AS {f.data_type}) {f.name}" for f in table.fields)
        )

    def stage(self, table: Table, df: DataFrame) -> str:
        """Write rows to a new staging table and return its name.

        A task that is rerun after committing writes duplicates, so retry on a row count mismatch.
        """
        expected_count = df.count()
        df = df.toDF(*map(self._as_stored, df.columns))
        for _ in range(STAGING_ATTEMPTS):
            staging_table = f"staged_{uuid4().hex}"
            self._create_if_absent(
                staging_table, _columns_ddl(table, self.settings.product)
            )
            df.write.jdbc(
                self.settings.url, staging_table, "append", self.settings.write_options
            )
            if (
                int(self._value(f"SELECT COUNT(*) FROM {staging_table}"))
                == expected_count
            ):
                return staging_table
            self._drop(staging_table)
        raise RuntimeError(
            f"could not stage exactly {expected_count} rows of {table.name}"
        )

    def commit(
        self, table: Table, staging_table: str, run_id: str, audit: Mapping
    ) -> None:
        columns = ", ".join(table.columns)
        copy_sql = f"INSERT INTO {self._named(table.name)} ({columns}) SELECT {columns} FROM {staging_table}"
        audit_sql = f"INSERT INTO {self._named(RUNS_TABLE)} VALUES (?, ?, ?)"
        try:
            with self._transaction() as connection:
                _prepare_statement(connection, copy_sql).execute()
                _prepare_statement(
                    connection, audit_sql, run_id, table.name, json.dumps(audit)
                ).execute()
        finally:
            self._drop(staging_table)

    def committed(self, table: Table, run_id: str) -> dict | None:
        query = f"SELECT audit FROM {self._named(RUNS_TABLE)} WHERE run_id = ? AND entity = ?"
        audit_json = self._value(query, run_id, table.name)
        return json.loads(audit_json) if audit_json else None

    def drop_created_tables(self) -> None:
        """Drop the tables created by this instance, child tables first."""
        for table_name in self._created[::-1]:
            self._drop(table_name)

    def _named(self, table_name: str) -> str:
        return self.prefix + (self.settings.table_names.get(table_name) or table_name)

    def _create_if_absent(self, table_name: str, ddl: str) -> None:
        with self._transaction() as connection:
            namespace = connection.getCatalog(), connection.getSchema()
            if (
                not connection.getMetaData()
                .getTables(*namespace, self._as_stored(table_name), None)
                .next()
            ):
                _prepare_statement(
                    connection, f"CREATE TABLE {table_name} ({ddl})"
                ).execute()
                self._created.append(table_name)

    def _drop(self, table_name: str) -> None:
        self._created.remove(table_name)
        with self._transaction() as connection:
            _prepare_statement(connection, f"DROP TABLE {table_name}").execute()

    def _value(self, query: str, *parameters: str) -> str | None:
        with self._transaction() as connection:
            result_set = _prepare_statement(
                connection, query, *parameters
            ).executeQuery()
            return result_set.getString(1) if result_set.next() else None

    @contextmanager
    def _transaction(self) -> Iterator:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(self.settings.login)
        connection = java.sql.DriverManager.getConnection(self.settings.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


def build_table_ddl(table: Table, dialect: str, parent_name: str = ORDERS.name) -> str:
    """Build the column definitions and key constraints of a CREATE TABLE for a SQL dialect.

    Keys are omitted on Derby, which ignores trailing spaces and would reject ids that the store
    treats as distinct.
    """
    clauses = [_columns_ddl(table, dialect)]
    if dialect != "derby":
        clauses.append(f"PRIMARY KEY ({', '.join(table.key)})")
        if table.parent:
            foreign_key = ", ".join(table.parent.key)
            clauses.append(
                f"FOREIGN KEY ({foreign_key}) REFERENCES {parent_name} ({foreign_key})"
            )
    return ", ".join(clauses)


def build_id_range_predicates(column: str, num_partitions: int) -> list[str]:
    """Build non-overlapping range predicates that cover all ids and split hex ids evenly."""
    bounds = [
        f"'{index * 0x10000 // num_partitions:04x}'"
        for index in range(1, num_partitions)
    ]
    if not bounds:
        return [f"{column} IS NOT NULL"]
    inner_ranges = (
        f"{column} >= {low} AND {column} < {high}" for low, high in pairwise(bounds)
    )
    return [f"{column} < {bounds[0]}", *inner_ranges, f"{column} >= {bounds[-1]}"]


def _columns_ddl(table: Table, dialect: str) -> str:
    return ", ".join(
        f"{column.name} {_sql_type(column, dialect)}{' NOT NULL' if column.required else ''}"
        for column in table.fields
    )


def _sql_type(column: Field, dialect: str) -> str:
    is_mysql = dialect in ("mysql", "mariadb")
    if column.data_type == TIME:
        return "DATETIME" if is_mysql else "TIMESTAMP"
    if column.data_type == TINYINT and not is_mysql:
        return "SMALLINT"
    if column.data_type != TEXT:
        return column.data_type.upper()
    if dialect == "derby":
        # Derby's lengths are not in characters, and it accepts Spark's null strings only in a CLOB.
        return "VARCHAR(32672)" if column.required else "CLOB"
    return f"VARCHAR({column.max_chars})" if column.max_chars else "TEXT"


def _prepare_statement(connection, sql: str, *parameters: str):
    statement = connection.prepareStatement(sql)
    for index, value in enumerate(parameters, start=1):
        statement.setString(index, value)
    return statement
