"""Group near-duplicate documents using LSH banding over HyperMinHash sketches.

1. Exact duplicates collapse into one node, and nodes that match on a band share a bucket.
2. Each node is compared only with the leaders of its buckets, so n nodes cost n comparisons.
3. If a bucket still spans several connected components, cross-component pairs are compared too.

An oversized bucket may only reflect a shared passage, so for step 3 its nodes are re-bucketed with
an exact prefix filter, which adds no false negatives. Each comparison first estimates similarity
from the sketches, then verifies the remaining candidates against their full shingle sets.
"""

from collections.abc import Iterable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from orderloom.llm import hyperminhash
from orderloom.llm.arrays import parent_indices
from orderloom.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    make_sliced_udf,
    to_struct_array,
)
from orderloom.llm.frames import passthrough_struct, materialize, text_or_empty
from orderloom.llm.shingles import build_prefix_buckets, hash_shingles, shingle_set
from orderloom.llm.text_counts import WHITESPACE_CHARS
from orderloom.operators.components import connected_components
from orderloom.operators.skew import HotKeys, find_hot_keys, salted_join

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")
# Including the id hash in the join key spreads exact duplicates across tasks, avoiding skew.
COPY_KEY_COLUMNS = ["digest", "copy"]
MAX_BUCKET_NODES = 8
# Prune a pair if its estimated similarity is this many standard errors below the threshold.
ESTIMATE_MARGIN = 6


def group_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least `percent`.

    Adds `n_shingles` (shingle set size), `component_id` (smallest id in the connected component)
    and `kept` (whether that is the row's own id). Texts that are null or have no words never match.
    Null ids sort last, and duplicate rows get identical results.
    """
    rows = _add_dedup_keys(docs, RESULT_COLUMNS)
    search = _SimilaritySearch(rows, shingle_words, percent)
    components = search.components()
    nodes = _with_roots(search.nodes, components)
    min_ids = nodes.groupBy("root").agg(F.min("doc_id").alias("first_id"))
    nodes = salted_join(
        nodes, min_ids, ["root"], "node", hot=find_hot_keys(components, ["root"])
    )
    component_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
    return salted_join(
        rows, nodes.select("digest", "size", "first_id"), ["digest"], "copy"
    ).select(
        "row.*",
        col("size").alias("n_shingles"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Return one row per `group_near_duplicates` group, preserving the schema of `docs`.

    Keeps the row with the smallest id, breaking ties by the smallest text digest.
    """
    rows = _add_dedup_keys(docs, ())
    search = _SimilaritySearch(rows, shingle_words, percent)
    min_key = F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("first")
    representatives = (
        _with_roots(search.nodes, search.components()).groupBy("root").agg(min_key)
    )
    representatives = representatives.select(
        "first.digest", xxhash64("first.doc_id").alias("copy"), "root"
    )
    has_words = (
        col("text").cast("string").rlike(f"[^{WHITESPACE_CHARS}]").alias("has_words")
    )
    joined = rows.select("row", *COPY_KEY_COLUMNS, has_words).join(
        representatives, COPY_KEY_COLUMNS, "left"
    )
    retained = joined.filter("root IS NOT NULL OR NOT has_words")
    return retained.dropDuplicates(COPY_KEY_COLUMNS).select("row.*")


def _add_dedup_keys(docs: DataFrame, result_columns: Iterable[str]) -> DataFrame:
    doc_id = col("doc_id").cast("long")
    text = text_or_empty().cast("binary")
    return docs.select(
        passthrough_struct(docs.columns, result_columns),
        doc_id.alias("doc_id"),
        text.alias("text"),
        unhex(sha2(text, 256)).substr(1, 16).alias("digest"),
        xxhash64(doc_id).alias("copy"),
    )


class _SimilaritySearch:
    """Finds similar pairs among the distinct texts in the output of `_add_dedup_keys`."""

    def __init__(self, rows: DataFrame, shingle_words: int, percent: int):
        if shingle_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity is from 1 to 100 percent"
            )
        self.shingle_words = shingle_words
        self.percent = percent
        sketch_udf = make_sliced_udf(
            partial(_compute_sketches, shingle_words), "size long, sketch binary"
        )
        sketched = rows.select("doc_id", "digest", sketch_udf(col("text")).alias("set"))
        duplicate_groups = sketched.groupBy("digest", "set.size", "set.sketch")
        nodes = duplicate_groups.agg(F.min("doc_id").alias("doc_id"))
        self.nodes = materialize(
            nodes.withColumn("node", monotonically_increasing_id()), "sketches"
        )
        self.banded = materialize(self._shared_bands(), "bands")

        oversized_flags = self.banded.groupBy("node").agg(
            F.max("crowded").alias("crowded")
        )
        candidates = self.nodes.join(oversized_flags, "node").withColumn(
            "copy", xxhash64("doc_id")
        )
        texts = (
            rows.select(*COPY_KEY_COLUMNS, "text")
            .join(candidates, COPY_KEY_COLUMNS)
            .dropDuplicates(COPY_KEY_COLUMNS)
        )
        self.suspects = materialize(
            texts.select("node", "crowded", "size", "sketch", "text"), "suspects"
        )

    def components(self) -> DataFrame:
        """Return the connected component `root` of each linked `node`."""
        members = materialize(self._members(), "buckets")
        hot_keys = find_hot_keys(members, ["bucket"])
        leader = F.max(struct("reach", "size", "node")).alias("other")
        buckets = members.groupBy("bucket").agg(leader, F.min("size").alias("least"))
        leader_pairs = salted_join(
            members, buckets, ["bucket"], "node", "inner", hot_keys
        )
        leader_pairs = materialize(
            leader_pairs.filter("least <= reach AND size <= other.reach"), "leaders"
        )
        components = connected_components(self._links(leader_pairs), with_roots=False)

        members_with_roots = materialize(
            _with_roots(leader_pairs.filter("NOT crowded").drop("other"), components),
            "placed",
        )
        cross_component_edges = self._links(
            _find_cross_component_pairs(members_with_roots, hot_keys)
        )
        return connected_components(
            components.union(cross_component_edges), with_roots=False
        )

    def _shared_bands(self) -> DataFrame:
        """Return the nodes of each multi-node LSH `bucket`, flagging oversized ones `crowded`."""
        width = hyperminhash.choose_band_width(self.percent / 100)
        band_keys = make_sliced_udf(
            partial(_compute_band_key_lists, width), "array<long>"
        )(col("sketch"))
        bands = self.nodes.filter("size > 0").select(
            "node", "size", explode(band_keys).alias("bucket")
        )
        bucket_sizes = bands.groupBy("bucket").count().filter("count > 1")
        shared_buckets = bucket_sizes.select(
            "bucket", (col("count") > MAX_BUCKET_NODES).alias("crowded")
        )
        return salted_join(bands, shared_buckets, ["bucket"], "node", "inner")

    def _members(self) -> DataFrame:
        """Return the members of both the LSH and the prefix filter buckets.

        `reach` is the size of the largest set a member can match. Two `refiltered` members need no
        comparison in an LSH bucket, because the prefix filter buckets already cover that pair.
        """
        oversized_members = self.suspects.filter("crowded").select("node", "text")
        prefix_members = build_prefix_buckets(
            oversized_members, self.shingle_words, self.percent
        )
        flags = self.suspects.select("node", col("crowded").alias("refiltered"))
        band_members = self.banded.join(flags, "node").withColumn("rest", col("size"))
        members = band_members.unionByName(
            prefix_members, allowMissingColumns=True
        ).fillna(False)
        max_match_size = expr(f"rest * {100 + self.percent} div {self.percent} - size")
        return members.withColumn("reach", max_match_size).drop("rest")

    def _links(self, candidates: DataFrame) -> DataFrame:
        """Return the candidate (`node`, `other`) pairs that meet the similarity threshold."""
        size_filtered = candidates.filter(
            "node != other.node AND size <= other.reach AND other.size <= reach"
        )
        pairs = materialize(
            size_filtered.selectExpr("other.node AS a", "node AS b").distinct(), "pairs"
        )
        if pairs.isEmpty():
            return pairs
        hot_keys = {side: find_hot_keys(pairs, [side]) for side in "ab"}
        for columns, predicate in (
            (["sketch", "size"], partial(_may_be_similar, self.percent)),
            (["text"], partial(_are_similar, self.shingle_words, self.percent)),
        ):
            for side, other_side in ("ba", "ab"):
                suffixed_columns = [name + side for name in columns]
                lookup = self.suspects.select("node", *columns).toDF(
                    side, *suffixed_columns
                )
                pairs = salted_join(
                    pairs, lookup, [side], other_side, "inner", hot_keys[side]
                )
            udf_args = (col(name + side) for name in columns for side in "ab")
            pairs = pairs.filter(
                make_sliced_udf(predicate, "boolean")(*udf_args)
            ).select("a", "b")
        return materialize(pairs, "links")


def _find_cross_component_pairs(members: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Pair each member with every `other` member of its bucket in a lower-ranked component.

    The bucket's largest component ranks first and the rest rank by `root`, so each pair appears
    once per bucket. A bucket with a single component yields no pairs, regardless of its size.
    """
    component_sizes = members.groupBy("bucket", "root").count()
    largest_root = F.max(struct("count", "root"))["root"].alias("largest")
    split_buckets = (
        component_sizes.groupBy("bucket")
        .agg(largest_root, count("*").alias("parts"))
        .filter("parts > 1")
    )
    members = salted_join(members, split_buckets, ["bucket"], "node", "inner", hot_keys)
    other = struct("node", "size", "reach", "root", "refiltered").alias("other")
    minority_members = members.filter("root != largest").select("bucket", other)
    pairs = salted_join(
        members, minority_members, ["bucket"], "node", "inner", hot_keys
    )
    unique_pairs = pairs.filter("root = largest OR root > other.root")
    return unique_pairs.filter("NOT (refiltered AND other.refiltered)")


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _compute_sketches(shingle_words: int, texts: pa.Array) -> pa.Array:
    hashes, sizes = hash_shingles(texts, shingle_words)
    data = hyperminhash.sketch(hashes, parent_indices(sizes), len(texts)).view(np.uint8)
    return to_struct_array(
        size=sizes,
        sketch=to_binary_array(data.ravel(), np.full(len(texts), data.shape[1])),
    )


def _unpack_registers(sketches: pa.Array) -> np.ndarray:
    return (
        flatten_bytes(sketches)[0].view(np.uint16).reshape(-1, hyperminhash.NUM_BUCKETS)
    )


def _compute_band_key_lists(width: int, sketches: pa.Array) -> pa.Array:
    keys = hyperminhash.compute_band_keys(_unpack_registers(sketches), width)
    return to_list_array(keys.ravel(), np.full(len(keys), keys.shape[1]))


def _may_be_similar(
    percent: int, left: pa.Array, right: pa.Array, *sizes: pa.Array
) -> pa.Array:
    sketches = _unpack_registers(left), _unpack_registers(right)
    estimate, num_buckets = hyperminhash.estimate_jaccard(
        *sketches, *map(np.asarray, sizes)
    )
    threshold = percent / 100
    std_error = np.sqrt(threshold * (1 - threshold) / num_buckets)
    return pa.array(estimate >= threshold - ESTIMATE_MARGIN * std_error)


def _are_similar(
    shingle_words: int, percent: int, left: pa.Array, right: pa.Array
) -> pa.Array:
    matches = []
    cached_text = None
    left_shingles = set()
    for left_text, right_text in zip(left.to_pylist(), right):
        if left_text != cached_text:
            cached_text = left_text
            left_shingles = shingle_set(left_text, shingle_words)
        right_shingles = shingle_set(right_text.as_py(), shingle_words)
        overlap = len(left_shingles & right_shingles)
        matches.append(
            100 * overlap
            >= percent * (len(left_shingles) + len(right_shingles) - overlap)
        )
    return pa.array(matches, pa.bool_())
