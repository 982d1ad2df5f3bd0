"""Parquet store maintenance: archive old orders and compact small files."""

from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, expr, lit, struct

from orderloom.operators.narrowing import prefilter_by_ids
from orderloom.operators.skew import flag_matches, salted_join
from orderloom.session import run_concurrently, create_local_df, union_all
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize, create_scratch_folder
from orderloom.sources.parquet_table import TARGET_FILE_BYTES
from orderloom.sources.store import ParquetStore
from orderloom.tables import TABLES_BY_DEPTH, ORDERS, PAYMENTS, REVIEWS, TABLES, Table

CUTOFF_SETTING = "spark.orderloom.archive.cutoff"
DEFAULT_CUTOFF = "2018-01-01"
FILE_BYTES_SETTING = "spark.orderloom.compact.fileBytes"


def archive_orders(
    store: ParquetStore, archive: ParquetStore, cutoff: datetime
) -> dict[Table, int]:
    """Archive orders purchased before `cutoff`, with their payments and reviews.

    Rows are copied to the archive parents first, and only then deleted from the store children
    first, so an interruption never loses or orphans a row. A rerun completes the move, even if the
    store has changed since. Identical rows are not archived twice, but a corrected row is archived
    alongside its older version. Returns the number of rows moved per table.
    """
    if store.root.qualified() == archive.root.qualified():
        raise ValueError("the archive needs a folder other than the store's")
    if cutoff.tzinfo:
        raise ValueError("stored times have no zone, so the cutoff must have none")
    is_old = col("order_purchase_timestamp") < lit(cutoff.isoformat()).cast(
        "timestamp_ntz"
    )
    orders = store.read(ORDERS).withColumn("moves", is_old.eqNullSafe(True))
    old_order_ids = orders.filter("moves").select("order_id")
    batch_name = f"archived-{uuid4().hex}"

    def flag_rows_to_archive(table: Table) -> DataFrame:
        if not table.parent:
            return orders
        child_df = flag_matches(
            store.read(table), old_order_ids, "moves", table.key[-1]
        )
        return materialize(child_df, f"archiving-{table.name}")

    def copy_to_archive(table: Table) -> None:
        to_archive_df = flagged_dfs[table].filter("moves").drop("moves")
        archived_df = prefilter_by_ids(
            archive.read(table), to_archive_df, table.key[0], moved_counts[table]
        )
        archive.table(table).append(
            _join_on_all_columns(to_archive_df, archived_df, "left_anti"), batch_name
        )

    def delete_from_store(table: Table) -> None:
        store.table(table).replace(
            flagged_dfs[table].filter("NOT moves").drop("moves"), batch_name
        )

    flagged_dfs = run_concurrently(store.spark, flag_rows_to_archive, TABLES)
    moved_counts = run_concurrently(
        store.spark, lambda table: flagged_dfs[table].filter("moves").count(), TABLES
    )
    for tables_at_depth in TABLES_BY_DEPTH:
        run_concurrently(
            store.spark, copy_to_archive, filter(moved_counts.get, tables_at_depth)
        )
    for tables_at_depth in reversed(TABLES_BY_DEPTH):
        run_concurrently(
            store.spark, delete_from_store, filter(moved_counts.get, tables_at_depth)
        )
    return moved_counts


def archive_old_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move old orders with their payments and reviews to a new archive, and summarize both stores.

    Returns the row counts in the three tables and the payment total per `location` and order id.
    Orphaned payments and reviews stay in the store. `spark.orderloom.archive.cutoff` sets the
    cutoff date.
    """
    store = Dataset(spark, data_dir).clone_store()
    archive = ParquetStore(spark, create_scratch_folder(spark, "archive").path)
    cutoff = datetime.fromisoformat(spark.conf.get(CUTOFF_SETTING, DEFAULT_CUTOFF))
    archive_orders(store, archive, cutoff)
    return _summarize_store_by_order(store, "store").unionByName(
        _summarize_store_by_order(archive, "archive")
    )


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stored rows in batches by purchase quarter, compact them and reconcile the result.

    Returns, per table, the batch count, the file and row counts before and after compaction, and
    the number of unchanged stored rows. Orphaned rows have no quarter and are excluded.
    `spark.orderloom.compact.fileBytes` sets the target file size.
    """
    dataset = Dataset(spark, data_dir)
    store = ParquetStore(spark, create_scratch_folder(spark, "store").path)
    parquet_tables = {table: store.table(table) for table in TABLES}
    target_file_bytes = int(spark.conf.get(FILE_BYTES_SETTING, str(TARGET_FILE_BYTES)))
    quarter = expr(
        "year(order_purchase_timestamp) || '-q' || quarter(order_purchase_timestamp)"
    )
    orders = dataset.stored(ORDERS).withColumn(
        "batch", concat_ws("-", lit("purchased"), quarter)
    )

    def append_by_quarter(table: Table) -> None:
        df = orders
        if table.parent:
            order_batches = orders.select("order_id", "batch")
            df = salted_join(
                dataset.stored(table), order_batches, ORDERS.key, table.key[-1], "inner"
            )
        parquet_tables[table].append_batches(
            df.select(*table.columns, "batch"), "batch"
        )

    def compact_table(table: Table) -> tuple:
        target = parquet_tables[table]
        batch_count = len(target.batches())
        files_before = target.file_count()
        rows_before = target.read().count()
        target.merge_small_files(target_file_bytes)
        compacted_df = target.read()
        rows_identical = _join_on_all_columns(
            dataset.stored(table), compacted_df, "left_semi"
        ).count()
        return (
            table.name,
            batch_count,
            files_before,
            target.file_count(),
            rows_before,
            compacted_df.count(),
            rows_identical,
        )

    for tables_at_depth in TABLES_BY_DEPTH:
        run_concurrently(spark, append_by_quarter, tables_at_depth)
    schema = (
        "entity string, batches bigint, files_before bigint, files_after bigint, "
        "rows_before bigint, rows_after bigint, rows_identical bigint"
    )
    return create_local_df(
        spark, list(run_concurrently(spark, compact_table, TABLES).values()), schema
    )


def _join_on_all_columns(
    left_df: DataFrame, right_df: DataFrame, how: str
) -> DataFrame:
    """Perform a null-safe semi or anti join on all columns."""
    row_struct = struct(*left_df.columns).alias("row")
    return (
        left_df.select(row_struct)
        .join(right_df.select(row_struct), "row", how)
        .select("row.*")
    )


def _summarize_store_by_order(store: ParquetStore, location: str) -> DataFrame:
    tagged_dfs = [
        store.read(ORDERS).selectExpr("order_id", "true AS is_order"),
        store.read(PAYMENTS).selectExpr(
            "order_id", "true AS is_payment", "payment_value"
        ),
        store.read(REVIEWS).selectExpr("order_id", "true AS is_review"),
    ]
    by_order = union_all(tagged_dfs, fill=True).groupBy(
        lit(location).alias("location"), "order_id"
    )
    return by_order.agg(
        count("is_order").alias("order_rows"),
        count("is_payment").alias("payment_rows"),
        count("is_review").alias("review_rows"),
        expr("CAST(nvl(sum(payment_value), 0) AS decimal(20,2)) AS paid_total"),
    )
