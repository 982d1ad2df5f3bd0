"""SparkSession configuration and helpers for concurrency, caching and building DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings affect performance only. The first lets adaptive query execution split every
# skewed join, and the others reduce planning time.
TUNING_CONFIG = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

MAX_SKETCH_TASKS = 4_096

# Guards per-call config overrides so that concurrent threads do not revert each other's changes.
SETTINGS_LOCK = Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder() -> SparkSession.Builder:
    """Return a tuned session builder. Master, sizing and directories come from `spark-submit`."""
    builder = SparkSession.builder.appName("orderloom").config(
        "spark.ui.enabled", "false"
    )
    return builder.config(map=TUNING_CONFIG)


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in changed}
    try:
        for name, value in changed.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run a few independent Spark actions concurrently, so stragglers do not leave cores idle."""
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = {item: pool.submit(inherit_job_group(func), item) for item in items}
        return {item: future.result() for item, future in futures.items()}


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for a block that runs several actions on it, and unpersist it on exit.

    Cached partitions are sized adaptively. By default their count would equal the session's shuffle
    partitions, and a small batch on a large cluster would be written as thousands of tiny files.
    """
    adaptive_cache_config = {
        "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
    }
    with SETTINGS_LOCK, settings(rows.sparkSession, adaptive_cache_config):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def coalesce_for_sketch(rows: DataFrame) -> DataFrame:
    """Coalesce to at most `MAX_SKETCH_TASKS` partitions, without a shuffle.

    A single task merges an aggregate's sketches, so their number must not grow with the data.
    """
    return rows.coalesce(MAX_SKETCH_TASKS)


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name; with `fill`, missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as an audit, as a local relation needing no Python worker."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
