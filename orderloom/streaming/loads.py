"""Streaming loads that write each key exactly once, with no watermark for late duplicates."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.fields import parse_text
from orderloom.operators.cleaning import (
    clean_records,
    clean_field,
    has_bad_number,
    to_stored_types,
    with_raw_record,
)
from orderloom.operators.integrity import fate, flag_has_order, get_known_order_ids
from orderloom.operators.skew import find_hot_keys
from orderloom.session import union_all
from orderloom.sources.dataset import Dataset
from orderloom.sources.store import ParquetStore
from orderloom.streaming.replay import replay
from orderloom.streaming.runner import (
    MicroBatch,
    StreamOptions,
    read_file_stream,
    track_key_states,
    create_seed_stream,
    start,
)
from orderloom.tables import ORDERS, PAYMENTS, ROW_POS, Table

_ROW_POS_SCHEMA = f"{ROW_POS} bigint"


def start_load(
    store: ParquetStore,
    table: Table,
    records: DataFrame,
    options: StreamOptions,
    orders: DataFrame | None = None,
) -> StreamingQuery:
    """Append a stream of raw records to a table and quarantine those that fail validation.

    Deduplication keeps the first record per key, even if that record is then rejected. Records with
    an invalid number are excluded from deduplication. A child record must reference an order in
    `orders`, which defaults to the orders stored when the record arrives. Existing keys and order
    IDs are loaded into the state store once, so each batch reads only its own records. Once first
    started, the stream must be the table's only writer.
    """
    target = store.table(table)
    quarantine = store.quarantine(table)

    def write_batch(batch: MicroBatch) -> None:
        cleaned_df = clean_records(
            with_raw_record(batch.rows.filter("is_new"), table), table
        )
        if table.parent:
            order_ids_df = batch.rows.filter("key.is_order").select("key.order_id")
            cleaned_df = flag_has_order(
                cleaned_df, order_ids_df, find_hot_keys(batch.rows, ORDERS.key)
            )
        classified_df = cleaned_df.withColumn("fate", fate(table))
        valid_df = to_stored_types(
            classified_df.filter("fate = 'loaded'"), table, ROW_POS
        )
        rejected_df = classified_df.filter("fate != 'loaded'").selectExpr(
            "raw.*", "fate AS reason"
        )
        target.append(valid_df, batch.name)
        quarantine.append(rejected_df, batch.name)
        target.compact(_ROW_POS_SCHEMA)
        quarantine.compact()

    surrogate_key = when(has_bad_number(table.fields), col(ROW_POS)).alias("own_key")
    key_cols = [clean_field(table.field(name)).alias(name) for name in table.key]
    stored_keys_df = create_seed_stream(
        target.read().select(*table.key), options, "keys"
    )
    keyed_streams = [
        records.select("*", struct(*key_cols, surrogate_key).alias("key")),
        stored_keys_df.select(
            struct(*table.key).alias("key"), lit(True).alias("stored")
        ),
    ]
    if table.parent:
        known_orders_df = _get_order_id_stream(store, orders, options).withColumn(
            "stored", lit(True)
        )
        referenced_orders_df = records.select(
            parse_text("order_id").alias("order_id"), lit(False)
        )
        order_key_expr = "struct(order_id, true AS is_order) AS key"
        keyed_streams.append(
            known_orders_df.union(referenced_orders_df).selectExpr(
                order_key_expr, "stored"
            )
        )
    is_stored = expr("count_if(stored) > 0 AS is_stored")
    states_df = track_key_states(
        union_all(keyed_streams, fill=True), ["key"], is_stored
    )
    output_filter = (
        "is_new OR (key.is_order AND is_stored)" if table.parent else "is_new"
    )
    return start(states_df.filter(output_filter), write_batch, options)


def _get_order_id_stream(
    store: ParquetStore, orders_df: DataFrame | None, options: StreamOptions
) -> DataFrame:
    """Stream the order IDs in `orders_df`, or the store's current and future IDs if it is None."""
    if orders_df is not None:
        return create_seed_stream(orders_df.select(*ORDERS.key), options, "orders")
    orders_table = store.table(ORDERS)
    published_df = read_file_stream(
        store.spark, orders_table.root.make().path, "order_id string"
    )
    return (
        published_df.union(_get_order_id_stream(store, orders_table.read(), options))
        if orders_table.base
        else published_df
    )


def stream_orders_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the orders export as a stream, across restarts, and return the appended orders."""
    return _replay_load(Dataset(spark, data_dir), ORDERS)


def stream_payments_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payments export as a stream, validated against the stored and exported orders."""
    dataset = Dataset(spark, data_dir)
    return _replay_load(
        dataset,
        PAYMENTS,
        get_known_order_ids(dataset.stored(ORDERS), dataset.export(ORDERS)),
    )


def _replay_load(
    dataset: Dataset, table: Table, orders: DataFrame | None = None
) -> DataFrame:
    store = dataset.clone_store()
    replay(partial(start_load, store, table, orders=orders), dataset.export(table))
    target = store.table(table)
    return target.read_batches(target.batches(), _ROW_POS_SCHEMA)
