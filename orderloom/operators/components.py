"""Connected components, computed in a number of iterations logarithmic in the longest path.

Alternates the large-star and small-star operations of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The small-star step is extended to merge all nodes that are connected
within a partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least, pmod

from orderloom.operators.skew import HotKeys, key_sketch, salted_join
from orderloom.session import coalesce_for_sketch
from orderloom.sources.folders import materialize

MIN_LINKS_PER_TASK = 5_000
MAX_LINKS_PER_TASK = 500_000
COMBINED_LINKS_PER_TASK = 100_000


def connected_components(edges: DataFrame, with_roots: bool = True) -> DataFrame:
    """Return each connected `node` and its `root`, given edges as two id columns of the same type.

    The root is the component's minimum id; strings compare by code point. Self-loops are ignored.
    Roots are also returned as nodes unless `with_roots` is false.
    """
    spark = edges.sparkSession
    endpoint_cols = edges.columns
    links = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    links = materialize(links.filter("node != root"), "components")
    # Merging within partitions needs no shuffle and fully resolves a small graph.
    num_partitions = links.count() // COMBINED_LINKS_PER_TASK + 1
    links = materialize(
        _link_within_partitions(links.coalesce(num_partitions)), "components"
    )
    while num_partitions > 1 and not _is_star_forest(links):
        aggs = count("*"), key_sketch(["node"]), key_sketch(["root"])
        [(num_links, node_sketch, root_sketch)] = (
            coalesce_for_sketch(links).agg(*aggs).collect()
        )
        hot_nodes = HotKeys.from_sketch(spark, ["node"], node_sketch)
        links = _shortcut_to_min_roots(
            links, HotKeys.from_sketch(spark, ["root"], root_sketch)
        )
        salt = pmod(F.hash("root"), hot_nodes.slices())
        repartitioned_df = links.repartition(
            _choose_task_count(spark, num_links), "node", salt
        )
        links = materialize(_link_within_partitions(repartitioned_df), "components")
    return links.union(links.select("root", "root").distinct()) if with_roots else links


def _choose_task_count(spark: SparkSession, num_links: int) -> int:
    """Choose enough tasks to bound per-task memory and use every core, unless they'd be tiny."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, num_links // MIN_LINKS_PER_TASK
    )
    return max(num_links // MAX_LINKS_PER_TASK + 1, parallelism)


def _link_within_partitions(links: DataFrame) -> DataFrame:
    """Link each node to the minimum id reachable through the links in its partition."""

    def process_in_chunks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunk = []
        for batch in batches:
            chunk.append(batch)
            if sum(map(len, chunk)) >= 2 * MAX_LINKS_PER_TASK:
                yield union_find(pa.Table.from_batches(chunk))
                chunk = []
        if chunk:
            yield union_find(pa.Table.from_batches(chunk))

    def union_find(table: pa.Table) -> pa.RecordBatch:
        ids = pc.unique(
            pa.chunked_array(table["node"].chunks + table["root"].chunks)
        ).sort()
        src, dst = (
            pc.index_in(table[column], ids).to_numpy() for column in ("node", "root")
        )
        parent = np.arange(len(ids))
        while (parent[src] != parent[dst]).any():
            lower, higher = np.sort([parent[src], parent[dst]], axis=0)
            np.minimum.at(parent, higher, lower)
            while (parent[parent] != parent).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(ids)))
        return pa.record_batch(
            {"node": ids.take(non_roots), "root": ids.take(parent[non_roots])}
        )

    return links.mapInArrow(process_in_chunks, links.schema.toNullable())


def _shortcut_to_min_roots(links: DataFrame, hot_roots: HotKeys) -> DataFrame:
    """Replace each node's root with that root's own minimum root, if it has one."""
    min_roots_df = links.groupBy("node").agg(F.min("root")).toDF("root", "lower")
    joined_df = salted_join(links, min_roots_df, ["root"], "node", hot=hot_roots)
    return joined_df.select("node", coalesce("lower", "root").alias("root"))


def _is_star_forest(links: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints_df = links.selectExpr("stack(2, node, 1, root, 0) AS (id, is_node)")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.max("is_node").alias("is_node"), count("*").alias("uses")
    )
    return degrees_df.filter("is_node = 1 AND uses > 1").isEmpty()
