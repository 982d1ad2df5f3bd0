"""Shared streaming utilities: a file source, stateful deduplication and exactly-once batches."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.dedup import keep_first
from orderloom.session import SETTINGS_LOCK, settings
from orderloom.sources.folders import Location, as_glob, short_lived_folder
from orderloom.sources.parquet_table import ParquetTable
from orderloom.tables import ROW_POS

PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

# Keys are never evicted, so keep state on disk in RocksDB unless the session overrides it.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint, trigger and state partitioning options for a streaming query.

    With an `interval`, such as "1 minute", the query runs until stopped. Without one, it processes
    the available data and terminates, and can be restarted later. `state_partitions` defaults to
    the session's shuffle partitions and cannot change after the first start.
    """

    checkpoint: str
    interval: str | None = None
    state_partitions: int | None = None


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's materialized `rows` and their `count`.

    A batch retried after a restart has the same rows and `name`, so writes to a `ParquetTable`
    under that name are idempotent.
    """

    rows: DataFrame
    count: int
    name: str


def read_file_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream the Parquet files that arrive in a directory or its subdirectories."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(as_glob(path))


def deduplicate_stream(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Keep the first row per key, ordered by batch and `row_pos`, however late duplicates arrive.

    A streaming `dropDuplicates` keeps an arbitrary row within a batch and shuffles all rows of a
    hot key to one task. This aggregation avoids both problems. A key is new if all its rows have
    the same batch timestamp.
    """
    return track_key_states(df, key_cols).filter("is_new").select(df.columns)


def track_key_states(
    df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return the first row, an `is_new` flag and any extra aggregates for each key in a batch.

    A row with a null `row_pos` never counts as the first row. It only triggers output of its key's
    state, so a batch can use the state store as a lookup index without reading any table.
    """
    timestamped_df = df.withColumn("batch_time", current_timestamp())
    arrival_time_expr = f"IF({ROW_POS} IS NULL, NULL, batch_time)"
    is_new = expr(f"nvl(min({arrival_time_expr}) = max(batch_time), false) AS is_new")
    return keep_first(timestamped_df, key_cols, is_new, *agg_exprs).drop("batch_time")


def create_seed_stream(df: DataFrame, options: StreamOptions, name: str) -> DataFrame:
    """Snapshot `df` at the job's first start and return a stream that emits it in batch one."""
    spark = df.sparkSession
    schema = df.schema.toNullable().toDDL()
    seed_table = ParquetTable(
        Location(spark, options.checkpoint) / "seeds" / name, schema
    )
    seed_table.append(df, "first-start")
    return read_file_stream(spark, seed_table.current_folder().path, schema)


def start(
    df: DataFrame, write_batch: Callable[[MicroBatch], None], options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query that calls `write_batch` for each non-empty micro-batch.

    Each batch is first materialized to Parquet, so state is computed and committed exactly once.
    Caching is not sufficient: Spark misses the cache when a plan references the batch twice.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with short_lived_folder(spark, "batch") as temp_dir:
            path = (temp_dir / "rows").path
            batch_df.write.parquet(path)
            materialized_df = spark.read.schema(batch_df.schema).parquet(path)
            if row_count := materialized_df.count():
                write_batch(
                    MicroBatch(materialized_df, row_count, f"{query_id}-{batch_id:08d}")
                )

    query_conf = {
        name: spark.conf.get(name, None) or value
        for name, value in STATE_SETTINGS.items()
    }
    if options.state_partitions:
        query_conf[PARTITIONS_SETTING] = str(options.state_partitions)
    trigger_kwargs = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger_kwargs)
    )
    with SETTINGS_LOCK, settings(spark, query_conf):
        return writer.option("checkpointLocation", options.checkpoint).start()
