"""Run individual load steps in isolation on a data directory's export.

Use these jobs to inspect the rows behind an unexpected count in a load audit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, when

from orderloom.functions.fields import is_missing
from orderloom.operators.cleaning import (
    BAD_NUMBER,
    parse_records,
    nullify_missing_tokens,
    clean_records,
    fill_missing,
    select_valid_rows,
)
from orderloom.operators.dedup import keep_first
from orderloom.operators.integrity import (
    HAS_ORDER,
    flag_has_order,
    get_known_order_ids,
    violations,
)
from orderloom.operators.profile import union_per_entity
from orderloom.operators.skew import find_hot_keys, salted_join
from orderloom.plans.load import append_checked, audit_frame, load_exports
from orderloom.plans.rehearsals import (
    write_export_files,
    create_scratch_database,
    temporary_sql_store,
)
from orderloom.sources.csv_files import read_csv
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize, create_scratch_folder
from orderloom.sources.store import ParquetStore, Store
from orderloom.tables import (
    CHILD_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    ROW_POS,
    TIME,
    Table,
)


def csv_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the payments export from CSV by header name, with typed columns and `csv_fault`."""
    path = write_export_files(Dataset(spark, data_dir), [PAYMENTS])[PAYMENTS]
    return parse_records(read_csv(spark, path, PAYMENTS, numbered=True), PAYMENTS)


def csv_null_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each null token in each column of the export."""
    dataset = Dataset(spark, data_dir)
    unpivoted_df = union_per_entity(
        lambda table: dataset.export(table).unpivot(
            [], table.columns, "column_name", "token"
        )
    )
    null_tokens = unpivoted_df.filter(isnotnull("token") & is_missing("token"))
    return null_tokens.groupBy("entity", "column_name", "token").agg(
        count("*").alias("fields")
    )


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported reviews, unparsed, with null tokens replaced by null."""
    return nullify_missing_tokens(Dataset(spark, data_dir).export(REVIEWS), REVIEWS)


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five order timestamps as timezone-naive, to the second; invalid ones are null."""
    timestamp_columns = [
        field.name for field in ORDERS.fields if field.data_type == TIME
    ]
    return _select_cleaned_fields(Dataset(spark, data_dir), ORDERS, *timestamp_columns)


def parse_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each exported review's creation date, dropping the time; invalid dates are null."""
    return _select_cleaned_fields(
        Dataset(spark, data_dir), REVIEWS, "review_creation_date"
    )


def fill_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three numeric columns of the exported payments, filling missing values with 0.

    Unparseable values are not filled: they stay null, and the record is flagged as `bad_number`.
    """
    numeric_columns = [field.name for field in PAYMENTS.fields if field.is_number]
    filled_df = fill_missing(Dataset(spark, data_dir).export(PAYMENTS), PAYMENTS)
    return filled_df.select(ROW_POS, *numeric_columns, BAD_NUMBER)


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid exported payments, cast to the store's schema."""
    return select_valid_rows(
        Dataset(spark, data_dir).export(PAYMENTS), PAYMENTS, ROW_POS
    )


def filter_null_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported reviews with a null `review_id`."""
    return normalize_nulls(spark, data_dir).filter(isnull("review_id"))


def null_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exported reviews with a null id, and how many a load drops as duplicates."""
    return filter_null_keys(spark, data_dir).selectExpr(
        "count(*) AS null_id_rows", "greatest(count(*) - 1, 0) AS null_id_duplicates"
    )


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and deduplicate the exported orders, keeping the first record and counting `copies`."""
    return _deduplicate_export(Dataset(spark, data_dir), ORDERS)


def dedup_composite_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first exported payment per order and sequence, treating a missing sequence as 0.

    Records flagged as `bad_number` are excluded from deduplication. Each is returned as its own
    row, with null for the unparseable values.
    """
    payments = fill_missing(Dataset(spark, data_dir).export(PAYMENTS), PAYMENTS)
    payments = payments.withColumn("own_key", when(col(BAD_NUMBER), col(ROW_POS)))
    deduped_df = keep_first(
        payments, [*PAYMENTS.key, "own_key"], count("*").alias("copies")
    )
    return deduped_df.drop("own_key")


def table_key_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read only the key column of the stored orders, as the orphan filter does."""
    return Dataset(spark, data_dir).stored(ORDERS).select(*ORDERS.key)


def distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stored and exported order ids: the valid parent keys after a load."""
    return _read_known_order_ids(Dataset(spark, data_dir))


def fk_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported payments and reviews that reference a stored or exported order."""
    dataset = Dataset(spark, data_dir)
    child_df = union_per_entity(
        lambda table: _select_cleaned_fields(dataset, table, "order_id"), CHILD_TABLES
    )
    return salted_join(
        child_df, _read_known_order_ids(dataset), ORDERS.key, ROW_POS, "left_semi"
    )


def fk_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported reviews, including duplicates, whose order id is null or unknown."""
    reviews = normalize_nulls(spark, data_dir).select(ROW_POS, "review_id", "order_id")
    known_order_ids = _read_known_order_ids(Dataset(spark, data_dir))
    return salted_join(reviews, known_order_ids, ORDERS.key, ROW_POS, "left_anti")


def stage_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exported payments and reviews after reading, deduplication and orphan removal."""
    dataset = Dataset(spark, data_dir)

    def count_rows_by_stage(table: Table) -> DataFrame:
        records = clean_records(dataset.export(table), table).select(
            ROW_POS, *table.linking_columns
        )
        deduped_df = keep_first(records, table.key, count("*").alias("copies"))
        hot_keys = find_hot_keys(records, ORDERS.key)
        return flag_has_order(
            deduped_df, _read_known_order_ids(dataset), hot_keys
        ).selectExpr(
            "nvl(sum(copies), 0) AS rows_read",
            "count(*) AS rows_distinct",
            f"count_if({HAS_ORDER}) AS rows_with_order",
        )

    return union_per_entity(count_rows_by_stage, CHILD_TABLES)


def create_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a database with the three tables and count constraint violations in the stored rows.

    All counts are 0 when the stored tables are safe to migrate to the new database.
    """
    dataset = Dataset(spark, data_dir)
    _, database = create_scratch_database(spark)

    def count_violations(table: Table) -> DataFrame:
        target_df = spark.table(f"{database}.{table.name}").select(table.columns)
        return violations(
            dataset.stored(table), table, target_df, dataset.stored(ORDERS)
        )

    return union_per_entity(count_violations)


def sink_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the exported orders to a Parquet table that does not exist yet, and read it back."""
    store = ParquetStore(spark, create_scratch_folder(spark, "store").path)
    return _append_and_read_orders(Dataset(spark, data_dir), store)


def sink_jdbc_batched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the exported orders to a new SQL table, 5,000 rows per batch, and read it back."""
    with temporary_sql_store(spark) as store:
        return materialize(
            _append_and_read_orders(Dataset(spark, data_dir), store), "read-back"
        )


def sink_skip_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments and reviews into an empty store; all are orphans, so no table is created."""
    store = ParquetStore(spark, create_scratch_folder(spark, "store").path)
    paths = write_export_files(Dataset(spark, data_dir), CHILD_TABLES)
    audits = load_exports(store, paths, numbered=True, keep_going=True)
    return audit_frame(store, audits).select(
        "entity",
        "outcome",
        "rows_read",
        "orphans_removed",
        col("entity").isin(store.root.names()).alias("table_created"),
    )


def post_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows of each stored table."""
    dataset = Dataset(spark, data_dir)
    return union_per_entity(
        lambda table: dataset.stored(table).agg(count("*").alias("rows_stored"))
    )


def _select_cleaned_fields(dataset: Dataset, table: Table, *columns: str) -> DataFrame:
    return clean_records(dataset.export(table), table).select(ROW_POS, *columns)


def _deduplicate_export(dataset: Dataset, table: Table) -> DataFrame:
    cleaned_df = clean_records(dataset.export(table), table).drop(BAD_NUMBER)
    return keep_first(cleaned_df, table.key, count("*").alias("copies"))


def _read_known_order_ids(dataset: Dataset) -> DataFrame:
    return get_known_order_ids(dataset.stored(ORDERS), dataset.export(ORDERS))


def _append_and_read_orders(dataset: Dataset, store: Store) -> DataFrame:
    append_checked(store, ORDERS, _deduplicate_export(dataset, ORDERS), "export")
    return store.read(ORDERS)
