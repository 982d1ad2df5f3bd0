"""Test generic operators against reference implementations, with many partitions and hot keys."""

import random
import re
from math import ceil

import pytest
from hypothesis import HealthCheck, example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, zeroifnull

from orderloom.operators import claims as claims_module
from orderloom.operators.bloom import build_bloom_filter, filter_definitely_absent
from orderloom.operators.claims import find_rejected_batches
from orderloom.operators.components import connected_components
from orderloom.operators.dedup import keep_first, keep_latest
from orderloom.operators.ranking import exact_percentiles
from orderloom.operators.running import (
    max_preceding,
    min_following,
    sum_preceding,
    with_hot_key_blocks,
    with_running_aggregates,
)
from orderloom.operators.skew import MAX_HOT_KEYS, find_hot_keys, salted_join
from orderloom.session import create_local_df
from tests.helpers import to_multiset

pytestmark = pytest.mark.usefixtures("like_a_cluster")
few_examples = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    database=None,
    suppress_health_check=list(HealthCheck),
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows share one hot key and a sixth have a null key."""
    key_expr = (
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 6 != 1 THEN string(id div 4) END"
    )
    return spark.range(1200).selectExpr(
        f"{key_expr} AS key", "id * id AS row_pos", "hash(id) AS value"
    )


def get_max_partition_share(df):
    partition_ids = df.select(spark_partition_id().alias("task"))
    counts = [count for _, count in partition_ids.groupBy("task").count().collect()]
    return max(counts) / sum(counts)


@few_examples
@example([None, "a", None, "A", "a"])
@given(st.lists(st.sampled_from([None, "a", "A", "a "]), max_size=30))
def test_deduplication_depends_only_on_row_position(spark, keys):
    rows = [(key, position) for position, key in enumerate(keys)]
    df = create_local_df(spark, rows, "key string, row_pos bigint").repartition(5)
    deduped_df = keep_first(df, ["key"])
    assert (
        to_multiset(deduped_df)
        == to_multiset(dict(reversed(rows)).items())
        == to_multiset(keep_first(deduped_df, ["key"]))
    )
    assert to_multiset(keep_latest(df, ["key"])) == to_multiset(dict(rows).items())


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(skewed, how):
    lookup_df = skewed.filter("key = 'hot' OR value > 0").groupBy("key").count()
    result = salted_join(skewed, lookup_df, ["key"], "row_pos", how)
    assert to_multiset(result) == to_multiset(skewed.join(lookup_df, "key", how))


def test_salted_join_rejects_mismatched_key_types(spark):
    with pytest.raises(TypeError, match="same types"):
        salted_join(
            spark.range(1), spark.range(1).selectExpr("int(id) AS id"), ["id"], "id"
        )


def test_salted_join_with_many_hot_keys_stays_within_jit_size_limit(spark, capsys):
    """The JVM does not JIT-compile methods with more than 8,000 bytes of bytecode."""
    key_expr = f"IF(id < {20 * MAX_HOT_KEYS}, id % {MAX_HOT_KEYS}, id) AS key"
    df = spark.range(21 * MAX_HOT_KEYS).selectExpr(key_expr, "id")
    hot_keys = find_hot_keys(df, ["key"])
    lookup_df = df.groupBy("key").count()
    assert to_multiset(lookup_df.select("count", hot_keys.slices())) == to_multiset(
        [(20, 3), (1, 1)] * MAX_HOT_KEYS
    )
    result = salted_join(df, lookup_df, ["key"], "id", "inner", hot_keys)
    assert to_multiset(result) == to_multiset(df.join(lookup_df, "key"))
    result.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) <= 8_000


def test_salted_join_spreads_hot_keys_across_partitions(skewed):
    lookup_df = skewed.groupBy("key").agg(F.max("value").alias("most"))
    assert get_max_partition_share(skewed.join(lookup_df, "key")) > 0.33
    assert (
        get_max_partition_share(
            salted_join(skewed, lookup_df, ["key"], "row_pos", "inner")
        )
        < 0.25
    )


def test_blockwise_running_aggregates_match_window_functions(skewed):
    df = skewed.dropna()
    blocks_df = with_hot_key_blocks(df, find_hot_keys(df, ["key"]), "row_pos")
    assert (
        blocks_df.groupBy("key", "block").count().agg(F.max("count")).first()[0] <= 24
    )
    value = col("value")
    aggregates = {
        "a": sum_preceding(value),
        "b": max_preceding(value),
        "c": min_following(value),
    }
    result = with_running_aggregates(
        blocks_df, ["key"], "row_pos", **aggregates
    ).select(*df.columns, *aggregates)
    window = Window.partitionBy("key").orderBy("row_pos")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    following_window = window.rowsBetween(1, Window.unboundedFollowing)
    expected = df.select(
        "*",
        zeroifnull(F.sum(value).over(preceding_window)),
        F.max(value).over(preceding_window),
        F.min(value).over(following_window),
    )
    assert to_multiset(result) == to_multiset(expected)


@few_examples
@example([5])
@example([16383, 16384, 16384, 16384, -1, 0, 2**40, 7, 7, 7])
@given(st.lists(st.integers(-(10**5), 10**5), min_size=1, max_size=60))
def test_exact_percentiles_match_nearest_rank_method(spark, values):
    df = create_local_df(
        spark, [("g", value) for value in values], "g string, value bigint"
    )
    percentiles = {"p1": 1, "p50": 50, "p90": 90, "p100": 100}
    expected = [
        sorted(values)[ceil(len(values) * p / 100) - 1] for p in percentiles.values()
    ]
    result = exact_percentiles(df, ["g"], "value", percentiles)
    assert to_multiset(result) == to_multiset(
        [("g", len(values), sum(values), *expected)]
    )


@pytest.mark.parametrize("per_task", [40, 1_000])
def test_connected_components_handles_long_chain_stars_and_self_loop(
    spark, monkeypatch, per_task
):
    monkeypatch.setattr(
        "orderloom.operators.components.COMBINED_LINKS_PER_TASK", per_task
    )
    monkeypatch.setattr("orderloom.operators.components.MAX_LINKS_PER_TASK", per_task)
    rng = random.Random(4)
    chain = [f"c{rng.random()}" for _ in range(200)] + ["\uff5e", "😀"]
    edges = [
        *zip(chain, chain[1:]),
        *zip(chain[1:9], chain),
        ("loop", "loop"),
        ("😁", "\uffee"),
    ]
    min_hub_star = ["a", *(f"l{n}" for n in range(60))]
    max_hub_star = [*(f"h{n}" for n in range(60)), "z"]
    edges += [("a", leaf) for leaf in min_hub_star] + [
        ("z", leaf) for leaf in max_hub_star
    ]
    components = chain, min_hub_star, max_hub_star, ["😁", "\uffee"]
    result = connected_components(create_local_df(spark, edges, "a string, b string"))
    assert to_multiset(result) == to_multiset(
        (node, min(nodes)) for nodes in components for node in nodes
    )


@pytest.mark.parametrize("shape", ["chain", "one hot key", "random"])
def test_rejected_batches_match_sequential_processing(spark, monkeypatch, shape):
    monkeypatch.setattr("orderloom.operators.claims.CLAIMS_PER_RANGE", 20)
    rng = random.Random(5)
    make_keys = {
        "chain": lambda n: {n, n + 1},
        "one hot key": lambda n: {-1, n} if n else {1},
        "random": lambda n: set(rng.choices(range(150), k=3)),
    }[shape]
    keys_by_batch = {n * 7 - 50: make_keys(n) for n in range(80)}
    claimed_keys, expected_rejected = set(), []
    for batch, keys in keys_by_batch.items():
        expected_rejected += [[batch]] if claimed_keys & keys else []
        claimed_keys |= set() if claimed_keys & keys else keys
    claims = [
        (batch, str(key)) for batch, keys in keys_by_batch.items() for key in keys
    ]
    result = find_rejected_batches(
        create_local_df(spark, claims, "batch bigint, key string")
    )
    assert to_multiset(result) == to_multiset(expected_rejected)


@pytest.mark.parametrize("sendings, rivals", [(3, 0), (10, 0), (3, 60)])
def test_resending_large_batch_keeps_range_sizes_bounded(
    spark, monkeypatch, sendings, rivals
):
    original_settle_ranges = claims_module._settle_ranges
    range_sizes = [0]

    def settle_ranges_spy(claims):
        range_sizes.extend(
            size for _, size in claims.groupBy("range").count().collect()
        )
        return original_settle_ranges(claims)

    monkeypatch.setattr(claims_module, "CLAIMS_PER_RANGE", 20)
    monkeypatch.setattr(claims_module, "_settle_ranges", settle_ranges_spy)
    large_batches = spark.range(5_000 * sendings).selectExpr(
        "id div 5000 batch", "string(id % 5000) key"
    )
    small_batches = spark.range(rivals).selectExpr(f"id + {sendings}", "string(id)")
    rejected_df = find_rejected_batches(large_batches.union(small_batches))
    assert to_multiset(rejected_df) == to_multiset(
        [batch] for batch in range(1, sendings + rivals)
    )
    assert 0 < max(range_sizes) <= (20 if rivals else sendings)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    ids_df = spark.range(60_000).selectExpr("id AS n", "md5(string(id)) AS id")
    bloom_filter = build_bloom_filter(ids_df.filter("n < 30000"), "id")
    assert bloom_filter.count() * 32 < 30_000 * 2.5
    absent_stats = (
        filter_definitely_absent(ids_df, "id", bloom_filter, "n")
        .agg(F.min("n"), F.count("*"))
        .first()
    )
    assert absent_stats[0] >= 30_000
    assert absent_stats[1] > 0.996 * 30_000
