"""Lenient loads that quarantine or park rows instead of rejecting a table or dropping orphans."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when

from orderloom.operators.cleaning import (
    BAD_NUMBER,
    clean_records,
    fault,
    to_stored_types,
    with_raw_record,
)
from orderloom.operators.dedup import keep_first
from orderloom.operators.integrity import (
    HAS_ORDER,
    constraint_violation,
    flag_has_order,
    flag_already_stored,
    get_known_order_ids,
    with_load_status,
)
from orderloom.operators.narrowing import prefilter_by_ids
from orderloom.operators.profile import union_per_entity
from orderloom.operators.skew import find_hot_keys, salted_join
from orderloom.plans.corrections import append_new_orders
from orderloom.session import run_concurrently
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import materialize
from orderloom.sources.parquet_table import ParquetTable
from orderloom.sources.store import ParquetStore
from orderloom.tables import (
    CHILD_TABLES,
    TABLES_BY_DEPTH,
    ORDERS,
    ROW_POS,
    TABLES,
    Table,
)

_ROW_POS_SCHEMA = f"{ROW_POS} bigint"

log = logging.getLogger(__name__)


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the resent export's valid rows, quarantine the rest, and return each row's status."""
    dataset = Dataset(spark, data_dir)
    exports = {table: dataset.resent(table) for table in TABLES}
    return load_valid_rows(dataset.clone_store(), exports, "resent")


def load_valid_rows(
    store: ParquetStore, exports: Mapping[Table, DataFrame], batch_id: str
) -> DataFrame:
    """Append the raw records that pass validation, parent table first, and quarantine the rest.

    The `fate` column holds each record's load status, the first match among `bad_number`,
    `null_required`, `over_limit`, `duplicate` (of an earlier valid record), `orphan`,
    `already_stored` and `loaded`. Rerunning with the same `batch_id` resumes the load.
    """

    def load_if_pending(table: Table) -> None:
        if table in exports and not store.table(table).find(batch_id):
            _load_table(store, table, exports[table], batch_id)

    def read_load_statuses(table: Table) -> DataFrame:
        loaded_df = store.table(table).read_batches([batch_id], _ROW_POS_SCHEMA)
        rejected_df = (
            store.quarantine(table).read_batches([batch_id]).select(ROW_POS, "reason")
        )
        return loaded_df.selectExpr(ROW_POS, "'loaded' AS fate").union(rejected_df)

    for tables_at_depth in TABLES_BY_DEPTH:
        run_concurrently(store.spark, load_if_pending, tables_at_depth)
    return union_per_entity(read_load_statuses, exports)


def _load_table(
    store: ParquetStore, table: Table, raw_df: DataFrame, batch_id: str
) -> None:
    spark = store.spark
    target = store.table(table)
    quarantine = store.quarantine(table)
    rows_read = raw_df.count()
    rejections_df = materialize(
        _find_rejected_records(store, table, raw_df, rows_read), "rejections"
    )
    valid_df = clean_records(raw_df.join(rejections_df, ROW_POS, "left_anti"), table)
    staged_valid = target.stage(to_stored_types(valid_df, table, ROW_POS))
    staged_rejected = quarantine.stage(
        raw_df.join(rejections_df, ROW_POS).select(quarantine.columns)
    )

    rows_written = (
        spark.read.schema(_ROW_POS_SCHEMA)
        .parquet(staged_valid.path, staged_rejected.path)
        .count()
    )
    if rows_read != rows_written:
        raise RuntimeError(
            f"{table.name}: {rows_read} rows read, but {rows_written} appended or quarantined"
        )
    log.info("%s: all %d rows read are appended or quarantined", table.name, rows_read)
    if not quarantine.find(batch_id):
        quarantine.publish(staged_rejected, batch_id)
    target.publish(staged_valid, batch_id)


def _find_rejected_records(
    store: ParquetStore, table: Table, raw_df: DataFrame, row_count: int
) -> DataFrame:
    """Return the row position and `reason` of each rejected record, shuffling only the keys.

    Load statuses are joined back on the unique row position, so a hot key causes no skew.
    """
    validated_df = clean_records(raw_df, table).withColumn("fault", fault(table))
    keys_df = materialize(
        validated_df.select(ROW_POS, *table.linking_columns, "fault"), "keys"
    )

    def read_prefiltered(stored_table: Table) -> DataFrame:
        return prefilter_by_ids(
            store.read(stored_table), keys_df, stored_table.key[0], row_count
        )

    deduped_df = flag_already_stored(
        keep_first(keys_df.filter("fault IS NULL"), table.key),
        read_prefiltered(table),
        table,
    )
    if table.parent:
        deduped_df = flag_has_order(
            deduped_df, read_prefiltered(ORDERS), find_hot_keys(keys_df, ORDERS.key)
        )
    status_df = deduped_df.select(
        ROW_POS, coalesce(constraint_violation(table), lit("loaded")).alias("fate")
    )
    reason = coalesce("fault", "fate", lit("duplicate")).alias("reason")
    return (
        keys_df.join(status_df, ROW_POS, "left")
        .select(ROW_POS, reason)
        .filter("reason != 'loaded'")
    )


def replay_parked_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Park the export's orphan records, then retry them after loading the resent orders."""
    dataset = Dataset(spark, data_dir)
    store = dataset.clone_store()
    known_orders_df = get_known_order_ids(
        dataset.stored(ORDERS), dataset.export(ORDERS)
    )

    def park_export_orphans(table: Table) -> None:
        park_orphans(store, table, dataset.export(table), known_orders_df, "export")

    run_concurrently(spark, park_export_orphans, CHILD_TABLES)
    append_new_orders(store, dataset.resent(ORDERS), "resent")
    states_by_table = run_concurrently(
        spark, lambda table: release_parked_orphans(store, table, "retry"), CHILD_TABLES
    )
    return union_per_entity(states_by_table.get, CHILD_TABLES)


def get_parked_table(store: ParquetStore, table: Table) -> ParquetTable:
    """Return the side table of raw child records whose parent order has not arrived yet."""
    return store.side_table(f"parked_{table.name}", table.raw_schema)


def park_orphans(
    store: ParquetStore,
    table: Table,
    raw_df: DataFrame,
    orders: DataFrame,
    batch_id: str,
) -> None:
    """Park the first parseable record per key if it references an order missing from `orders`."""
    parked_table = get_parked_table(store, table)
    cleaned_df = clean_records(raw_df, table)
    parseable_df = cleaned_df.filter(~col(BAD_NUMBER)).select(
        ROW_POS, *table.linking_columns
    )
    deduped_df = keep_first(parseable_df, table.key).filter(isnotnull("order_id"))
    hot_keys = find_hot_keys(cleaned_df, ORDERS.key)
    orphans_df = salted_join(
        deduped_df, orders, ORDERS.key, ROW_POS, "left_anti", hot_keys
    )
    new_orphans_df = orphans_df.join(
        clean_records(parked_table.read(), table), list(table.key), "left_anti"
    )
    # Only keys have been shuffled so far. Fetch the few full records by row position.
    positions_df = materialize(new_orphans_df.select(ROW_POS), "orphan-positions")
    parked_table.append(raw_df.join(positions_df, ROW_POS, "left_semi"), batch_id)


def release_parked_orphans(
    store: ParquetStore, table: Table, batch_id: str
) -> DataFrame:
    """Append the parked records whose order is now stored, and return each record's `state`.

    The state is `released`, `waiting`, or `rejected` (quarantined for violating another rule).
    States are persisted before any table changes, so rerunning with the same `batch_id` resumes.
    """
    parked_table = get_parked_table(store, table)
    cleaned_df = clean_records(with_raw_record(parked_table.read(), table), table)
    status_df = with_load_status(
        cleaned_df, table, store.read(table), store.read(ORDERS)
    )
    state = when(~col(HAS_ORDER), "waiting").when(col("fate") == "loaded", "released")
    status_df = status_df.withColumns(
        {"reason": col("fate"), "state": state.otherwise("rejected")}
    )
    schema = f"{table.raw_schema}, reason string, state string"
    retry_table = store.side_table(f"retried_{table.name}", schema)
    retry_table.append(status_df.select("raw.*", "reason", "state"), batch_id)

    def read_by_state(state_name: str) -> DataFrame:
        return (
            retry_table.read_batches([batch_id])
            .filter(col("state") == state_name)
            .drop("state")
        )

    store.table(table).append(
        to_stored_types(clean_records(read_by_state("released"), table), table),
        batch_id,
    )
    store.quarantine(table).append(read_by_state("rejected"), batch_id)
    parked_table.replace(read_by_state("waiting").drop("reason"), batch_id)
    return retry_table.read_batches([batch_id]).select(ROW_POS, "order_id", "state")
