"""Dry runs of the strict load of a data directory's export, on a fresh copy of its stored tables.

A dry run follows the same code path as a real load, from CSV files to committed tables, and shows
the result of that load without modifying the data directory.
"""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    expr,
    inline,
    length,
    lit,
    struct,
    zeroifnull,
)

from orderloom.operators.profile import aggregate_per_column, union_per_entity
from orderloom.plans.load import TableAudit, audit_frame, load_exports
from orderloom.plans.reports import build_standard_reports
from orderloom.session import run_concurrently, create_local_df, union_all
from orderloom.sources.csv_files import write_csv
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize, create_scratch_folder
from orderloom.sources.sql_store import JdbcSettings, SqlStore
from orderloom.sources.store import ParquetStore, Store
from orderloom.tables import (
    ORDERS,
    PAYMENTS,
    REVIEWS,
    ROW_POS,
    TABLES,
    TEXT,
    Field,
    Table,
)

# Non-ISO timestamp formats used by the shop's upstream sources.
DECLARED_TIMESTAMP_FORMATS = ("dd/MM/yyyy HH:mm", "yyyy-MM-dd HH:mm", "yyyy/MM/dd")


class _SimulatedInterruption(Exception):
    """Raised to abort a load deliberately and exercise its restart."""


def write_export_files(
    dataset: Dataset, tables: Sequence[Table] = TABLES
) -> dict[Table, str]:
    """Write the export tables unchanged to CSV, including `row_pos`, and return their paths."""
    return _write_scratch_csv(
        {
            table: dataset.export(table).select(*table.columns, ROW_POS)
            for table in tables
        }
    )


def copy_stored_rows(dataset: Dataset, store: Store) -> None:
    """Copy a dataset's stored rows unchanged into a new store, committing the parent first."""
    staged_by_table = run_concurrently(
        dataset.spark, lambda table: store.stage(table, dataset.stored(table)), TABLES
    )
    for table, staged in staged_by_table.items():
        store.commit(table, staged, "initial-copy", {})


def create_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database with the three typed tables and copy the stored rows into it.

    Returns one row per column with its catalog metadata and non-null count.
    """
    store, database = create_scratch_database(spark)
    copy_stored_rows(Dataset(spark, data_dir), store)
    store.register(database)
    return union_per_entity(
        lambda table: _describe_table(spark, f"{database}.{table.name}", table)
    )


def create_scratch_database(spark: SparkSession) -> tuple[ParquetStore, str]:
    """Create an empty store in scratch space and return it with its catalog database name."""
    store = ParquetStore(spark, create_scratch_folder(spark, "store").path)
    database = f"shop_{uuid4().hex}"
    store.register(database)
    return store, database


def etl_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders export atomically and return the resulting orders table."""
    return _load_and_read_table(Dataset(spark, data_dir), ORDERS)


def etl_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments export atomically after the orders and return the payments table."""
    return _load_and_read_table(Dataset(spark, data_dir), PAYMENTS)


def etl_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the reviews export atomically after the orders and return the reviews table."""
    return _load_and_read_table(Dataset(spark, data_dir), REVIEWS)


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables, parent first, and return each table's outcome and row counts."""
    dataset = Dataset(spark, data_dir)
    store = dataset.clone_store()
    audits = load_exports(
        store, write_export_files(dataset), numbered=True, preview=True
    )
    return audit_frame(store, audits).select(
        "entity",
        "outcome",
        "rows_read",
        "duplicates_removed",
        "orphans_removed",
        "rows_appended",
        "rows_stored",
    )


def etl_declared_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables with additional timestamp formats and audit the values they recover.

    The timestamp, duplicate and orphan counts cover all input records. `time_total` sums each
    table's timestamps and dates after the load as epoch seconds, so it exposes a misparsed date.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.clone_store()
    audits = load_exports(
        store,
        write_export_files(dataset),
        numbered=True,
        time_patterns=DECLARED_TIMESTAMP_FORMATS,
    )

    def sum_epoch_seconds(table: Table) -> DataFrame:
        epoch_seconds = sum(
            (zeroifnull(_control_value(f)) for f in table.time_fields), lit(0)
        )
        total = zeroifnull(F.sum(epoch_seconds.cast("decimal(28,0)")))
        return store.read(table).agg(total.alias("time_total"))

    return (
        audit_frame(store, audits)
        .join(union_per_entity(sum_epoch_seconds), "entity")
        .selectExpr(
            "entity",
            "outcome",
            "times_recovered",
            "times_bad",
            "duplicates_as_read AS duplicates_before",
            "orphans_as_read AS orphans_before",
            "rows_appended",
            "time_total",
        )
    )


def etl_then_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an initial load into new, empty tables and return the five standard reports."""
    store, database = create_scratch_database(spark)
    load_exports(store, write_export_files(Dataset(spark, data_dir)), numbered=True)
    store.register(database)
    return build_standard_reports(store)


def etl_rerun_refused(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the same export twice to show that the second run is rejected for key conflicts."""
    dataset = Dataset(spark, data_dir)
    store = dataset.clone_store()
    paths = write_export_files(dataset)
    return union_all(
        audit_frame(store, load_exports(store, paths, numbered=True)).select(
            lit(run_number).alias("run_number"),
            "entity",
            "outcome",
            "keys_already_stored",
            "rows_appended",
            "rows_stored",
        )
        for run_number in (1, 2)
    )


def etl_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a load with payments staged but not committed, then resume it to completion.

    The restart shares only the run ID and the store directory with the first attempt.
    """
    dataset = Dataset(spark, data_dir)
    store = dataset.clone_store()
    paths = write_export_files(dataset)
    run_id = "stopped-load"

    def interrupt_at_payments(audit: TableAudit) -> None:
        if audit.entity == PAYMENTS.name:
            raise _SimulatedInterruption

    with suppress(_SimulatedInterruption):
        first_attempt_paths = {table: paths[table] for table in (ORDERS, PAYMENTS)}
        load_exports(
            store,
            first_attempt_paths,
            run_id,
            numbered=True,
            before_commit=interrupt_at_payments,
        )
    rows_at_stop = run_concurrently(
        spark, lambda table: store.read(table).count(), TABLES
    )
    audits = load_exports(store, paths, run_id, numbered=True)
    appended_counts = {
        a.entity: 0 if a.committed_earlier else a.rows_appended for a in audits
    }
    return union_per_entity(
        lambda table: store.read(table).selectExpr(
            f"{rows_at_stop[table]}L AS rows_at_stop",
            f"{appended_counts[table.name]}L AS rows_appended_on_restart",
            "count(*) AS rows_stored",
            f"count(DISTINCT {', '.join(table.key)}) AS distinct_keys",
        )
    )


def backup_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the stored tables to CSV, reload them, and count the rows restored exactly.

    Orphans and rows with text that parses as missing, such as the title `NA`, do not round-trip.
    """
    stored_dfs = {table: Dataset(spark, data_dir).stored(table) for table in TABLES}
    restored_store = ParquetStore(spark, create_scratch_folder(spark, "store").path)
    outcomes = {
        audit.entity: audit.outcome
        for audit in load_exports(restored_store, _write_scratch_csv(stored_dfs))
    }

    def reconcile_table(table: Table) -> DataFrame:
        row_struct = struct(*table.columns).alias("row")
        restored_df = restored_store.read(table).select(
            row_struct, lit(True).alias("is_restored")
        )
        joined_df = (
            stored_dfs[table].select(row_struct).join(restored_df, "row", "left")
        )
        return joined_df.selectExpr(
            f"'{outcomes[table.name]}' AS outcome",
            "count(*) AS rows_stored",
            "count(is_restored) AS rows_restored_exactly",
        )

    return union_per_entity(reconcile_table)


def etl_to_sql_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all tables into a SQL database and return control totals of the data read back."""
    dataset = Dataset(spark, data_dir)
    with temporary_sql_store(spark) as store:
        copy_stored_rows(dataset, store)
        load_exports(store, write_export_files(dataset), numbered=True)
        totals_df = union_per_entity(
            lambda table: control_totals(store.read(table), table)
        )
        return materialize(totals_df, "control-totals")


@contextmanager
def temporary_sql_store(spark: SparkSession) -> Iterator[SqlStore]:
    """Yield a store with uniquely named tables that are dropped on exit.

    Uses the database configured on the session, falling back to an embedded one.
    """
    settings = JdbcSettings.from_session(spark) or JdbcSettings.embedded(spark)
    store = SqlStore(spark, settings, prefix=f"rehearsal_{uuid4().hex[:12]}_")
    try:
        yield store
    finally:
        store.drop_created_tables()


def control_totals(df: DataFrame, table: Table) -> DataFrame:
    """Return per-column row, non-null and distinct counts, and a control total for reconciliation.

    The total sums numbers by value, strings by length, and timestamps and dates by epoch seconds.
    """
    field_structs = [
        struct(
            lit(field.name).alias("column_name"),
            col(field.name).cast("string").alias("text"),
            _control_value(field).cast("decimal(18,2)").alias("value"),
        )
        for field in table.fields
    ]
    totals_df = (
        df.select(inline(array(*field_structs)))
        .groupBy("column_name")
        .agg(
            count("*").alias("row_count"),
            count("text").alias("filled_rows"),
            count_distinct("text").alias("distinct_values"),
            F.sum("value").cast("decimal(38,2)").alias("control_total"),
        )
    )
    column_name_rows = [[name] for name in table.columns]
    columns_df = create_local_df(
        df.sparkSession, column_name_rows, "column_name string"
    )
    return columns_df.join(totals_df, "column_name", "left").fillna(0)


def _write_scratch_csv(table_dfs: Mapping[Table, DataFrame]) -> dict[Table, str]:
    spark = next(iter(table_dfs.values())).sparkSession
    root = create_scratch_folder(spark, "csv")
    paths = {table: (root / table.name).path for table in table_dfs}
    run_concurrently(
        spark, lambda table: write_csv(table_dfs[table], paths[table]), table_dfs
    )
    return paths


def _control_value(field: Field) -> Column:
    if field.is_number:
        return col(field.name)
    if field.data_type == TEXT:
        return length(field.name)
    return expr(
        f"bigint(CAST({field.name} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01')"
    )


def _load_and_read_table(dataset: Dataset, table: Table) -> DataFrame:
    """Load and return a table. A child table is loaded even if its parent's load fails."""
    store = dataset.clone_store()
    paths = write_export_files(
        dataset, [table.parent, table] if table.parent else [table]
    )
    load_exports(store, paths, numbered=True, keep_going=True)
    return store.read(table)


def _describe_table(
    spark: SparkSession, qualified_name: str, table: Table
) -> DataFrame:
    df = spark.table(qualified_name)
    dtypes = dict(df.dtypes)
    properties = dict(spark.sql(f"SHOW TBLPROPERTIES {qualified_name}").collect())
    key_positions = {
        key: n for n, key in enumerate(properties["primary_key"].split(","), start=1)
    }
    return aggregate_per_column(
        df,
        table.fields,
        lambda field: {
            "position": lit(df.columns.index(field.name) + 1),
            "data_type": lit(dtypes[field.name]),
            "required": lit(field.name in properties["required"].split(",")),
            "key_position": lit(key_positions.get(field.name)).cast("int"),
            "parent_table": lit(properties.get(f"parent.{field.name}")).cast("string"),
            "filled_rows": count(field.name),
        },
    )
