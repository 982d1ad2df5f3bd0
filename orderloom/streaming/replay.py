"""Replay static tables through a streaming job to backfill its outputs or test restart recovery."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from orderloom.session import run_concurrently
from orderloom.sources.folders import Location, create_scratch_folder
from orderloom.streaming.runner import (
    PARTITIONS_SETTING,
    StreamOptions,
    read_file_stream,
)
from orderloom.tables import ROW_POS

BATCHES_SETTING = "spark.orderloom.replay.batches"
DEFAULT_BATCHES = 3
INPUT_BYTES_PER_PARTITION = 16 << 20


def replay(start_job: Callable[..., StreamingQuery], *dfs: DataFrame) -> None:
    """Feed DataFrames to a job as batches of files, restarting the job between batches.

    `start_job` receives one stream per DataFrame, followed by its `StreamOptions`. A DataFrame with
    a `row_pos` column is replayed in that order; otherwise the order is unspecified.
    """
    spark = dfs[0].sparkSession
    num_batches = int(spark.conf.get(BATCHES_SETTING, str(DEFAULT_BATCHES)))
    root = create_scratch_folder(spark, "replay")
    inputs = {root / f"input-{index}": df for index, df in enumerate(dfs)}
    streams = run_concurrently(
        spark, lambda folder: _prepare(inputs[folder], num_batches, folder), inputs
    )

    target_partitions = max(
        spark.sparkContext.defaultParallelism, root.size() // INPUT_BYTES_PER_PARTITION
    )
    num_partitions = min(target_partitions, int(spark.conf.get(PARTITIONS_SETTING)))
    options = StreamOptions((root / "checkpoint").path, state_partitions=num_partitions)
    for batch_id in range(num_batches):
        for folder in inputs:
            pending_dir = folder / "pending" / f"batch={batch_id}"
            if pending_dir.exists():
                pending_dir.move_to(folder / "arrived" / f"batch-{batch_id}")
        start_job(*streams.values(), options).awaitTermination()


def _prepare(df: DataFrame, num_batches: int, folder: Location) -> DataFrame:
    """Write the rows to `pending`, partitioned by batch, and return a file stream on `arrived`."""
    if ROW_POS in df.columns:
        boundaries = df.approxQuantile(
            ROW_POS, [n / num_batches for n in range(1, num_batches)], 0.01
        )
        batch_id = sum(
            ((col(ROW_POS) > boundary).cast("int") for boundary in boundaries), lit(0)
        )
    else:
        batch_id = pmod(F.hash(*df.columns), lit(num_batches))
    df.withColumn("batch", batch_id).write.partitionBy("batch").parquet(
        (folder / "pending").path
    )
    return read_file_stream(
        df.sparkSession, (folder / "arrived").make().path, df.schema.toDDL()
    )
