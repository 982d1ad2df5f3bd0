"""Test physical plans for column pruning, shuffle counts and broadcast thresholds."""

import pytest

from orderloom.jobs import get_jobs_by_name
from orderloom.operators import merge, narrowing, ranking
from orderloom.plans.corrections import upsert_payments
from orderloom.plans.corrections_sql import UPSERT_PAYMENTS
from orderloom.plans.rehearsals import etl_reviews
from orderloom.plans.rehearsals_sql import ETL_REVIEWS
from orderloom.sources.dataset import Dataset
from orderloom.tables import ORDERS
from tests.helpers import assert_matches_sql, to_multiset, get_physical_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.mark.parametrize(
    "name, shuffles, expected",
    [
        ("orders_by_status", 1, "ReadSchema: struct<order_status:string>"),
        ("top_orders_by_payments", 1, "TakeOrderedAndProject(limit=3"),
        ("table_key_scan", 0, "ReadSchema: struct<order_id:string>"),
        ("head_sample", 0, "TakeOrderedAndProject(limit=5"),
        ("column_profile", 0, "partial_count"),
        ("dedup_keep_first", 1, "partial_min_by"),
        ("payment_sequence_gaps", 2, "GreaterThan(payment_sequential,0)"),
        ("review_words_by_score", 2, "row_number(), 20, Partial"),
        ("order_consistency_faults", 3, "ReadSchema: struct<order_id:string>"),
        ("daily_order_backlog", 1, "partial_sum"),
    ],
)
def test_job_plan_has_expected_shuffles_and_optimizations(
    spark, data_dirs, name, shuffles, expected
):
    plan = get_physical_plan(get_jobs_by_name()[name](spark, data_dirs["shop"]))
    assert plan.count("Exchange hashpartitioning") == shuffles
    assert expected in plan


def test_ids_are_broadcast_only_for_small_batches(spark):
    stored_df = spark.range(100)
    batch_df = spark.range(3)
    candidate_df, remaining_df = narrowing.split_by_candidate_ids(
        stored_df, batch_df, "id", 3
    )
    assert "Exchange hashpartitioning" not in get_physical_plan(
        candidate_df.union(remaining_df)
    )
    assert (to_multiset(candidate_df), to_multiset(remaining_df)) == (
        to_multiset(batch_df),
        to_multiset(spark.range(3, 100)),
    )
    assert (
        narrowing.prefilter_by_ids(
            stored_df, batch_df, "id", narrowing.MAX_BROADCAST_IDS + 1
        )
        is stored_df
    )


@pytest.mark.parametrize(
    "job, sql",
    [(upsert_payments, UPSERT_PAYMENTS), (etl_reviews, ETL_REVIEWS)],
    ids=["merge", "load"],
)
def test_batch_above_broadcast_threshold_matches_reference_sql(
    spark, data_dirs, monkeypatch, job, sql
):
    monkeypatch.setattr(narrowing, "MAX_BROADCAST_IDS", 0)
    monkeypatch.setattr(merge, "MAX_BROADCAST_BYTES", 0)
    assert_matches_sql(job(spark, data_dirs["odd"]), sql, data_dirs["odd"])


def test_percentiles_skip_broadcast_above_rank_threshold(spark, monkeypatch):
    monkeypatch.setattr(ranking, "MAX_BROADCAST_RANKS", 1)
    df = spark.range(6).selectExpr("id div 3 AS g", "id")
    medians = ranking.exact_percentiles(df, ["g"], "id", {"median": 50})
    assert "BroadcastExchange" not in get_physical_plan(medians)
    assert to_multiset(medians.select("median")) == to_multiset([[1], [4]])


def test_small_merge_scans_stored_non_key_columns_once(spark, data_dirs):
    dataset = Dataset(spark, data_dirs["shop"])
    incoming_df = merge.newest_versions(dataset.resent(ORDERS), ORDERS)
    plan = get_physical_plan(merge.merge(dataset.stored(ORDERS), incoming_df, ORDERS))
    scans = [line for line in plan.splitlines() if "stored_orders" in line]
    assert sorted("ReadSchema: struct<order_id:string>" in scan for scan in scans) == [
        False,
        True,
    ]


def test_primary_key_check_prefilters_stored_keys_before_shuffle(spark, data_dirs):
    plan = get_physical_plan(
        get_jobs_by_name()["check_primary_key"](spark, data_dirs["shop"])
    )
    assert plan.count("LeftSemi, BuildRight") == 3
