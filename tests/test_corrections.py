"""Tests for the stored results and idempotency of upserts and lenient loads."""

from orderloom.operators.integrity import violations
from orderloom.operators.merge import get_changed_rows, newest_versions
from orderloom.plans.corrections import (
    SUMMARY_SCHEMA,
    append_new_orders,
    save_counts,
    update_counts,
    upsert,
)
from orderloom.plans.quarantine import (
    load_valid_rows,
    park_orphans,
    get_parked_table,
    release_parked_orphans,
)
from orderloom.sources.dataset import Dataset
from orderloom.tables import ORDERS, REVIEWS, TABLES
from tests.helpers import to_multiset, order, make_raw_records, make_review


def test_incremental_counts_match_full_recount_and_upsert_is_idempotent(
    spark, data_dirs
):
    dataset = Dataset(spark, data_dirs["odd"])
    store = dataset.clone_store()
    incremental_counts = store.side_table("updated", SUMMARY_SCHEMA)
    recomputed_counts = store.side_table("recounted", SUMMARY_SCHEMA)
    save_counts(
        incremental_counts, {table: store.read(table) for table in TABLES}, "before"
    )
    changes_by_table = {}
    for table in TABLES:
        incoming_df = newest_versions(
            dataset.resent(table), table, table.parent and store.read(ORDERS)
        )
        changes_by_table[table] = get_changed_rows(
            store.read(table), incoming_df, table
        )
        merged_df = upsert(store, table, dataset.resent(table), "first")
        assert merged_df.select("action").distinct().count() == 4
        rerun_df = upsert(store, table, dataset.resent(table), "second")
        assert set(to_multiset(rerun_df.select("action"))) == {
            ("unchanged",),
            ("untouched",),
        }
    for _ in range(2):
        update_counts(incremental_counts, changes_by_table, "first")
    save_counts(
        recomputed_counts, {table: store.read(table) for table in TABLES}, "after"
    )
    assert to_multiset(incremental_counts.read()) == to_multiset(
        recomputed_counts.read()
    )


def test_lenient_load_enforces_constraints_and_quarantines_raw_records(
    spark, store, data_dirs
):
    dataset = Dataset(spark, data_dirs["odd"])
    exports = {table: dataset.resent(table) for table in TABLES}
    assert (
        load_valid_rows(store, exports, "first").select("fate").distinct().count() == 6
    )
    for table in TABLES:
        violations_df = violations(store.read(table), table, orders=store.read(ORDERS))
        assert violations_df.filter("violations > 0").isEmpty()
        quarantined_rows = to_multiset(store.quarantine(table).read().drop("reason"))
        assert (
            (to_multiset(exports[table]) - quarantined_rows).total()
            == store.read(table).count()
            > 0
        )
    assert load_valid_rows(store, exports, "second").filter("fate = 'loaded'").isEmpty()


def test_parked_reviews_are_released_when_parent_order_arrives(spark, store):
    reviews_df = make_raw_records(
        spark,
        REVIEWS,
        make_review("r1", "late"),
        make_review("r1", "never"),
        make_review("r2", "late", created="junk"),
        make_review("r3", "never", created="junk"),
        make_review("r4", None),
        make_review("r5", "late", score="five"),
    )
    for batch_id in ("first", "repeated"):
        park_orphans(store, REVIEWS, reviews_df, store.read(ORDERS), batch_id)
    append_new_orders(store, make_raw_records(spark, ORDERS, order("late")), "orders")
    expected_states = [
        (1, "late", "released"),
        (3, "late", "rejected"),
        (4, "never", "waiting"),
    ]
    assert to_multiset(release_parked_orphans(store, REVIEWS, "retry")) == to_multiset(
        expected_states
    )
    assert to_multiset(release_parked_orphans(store, REVIEWS, "retry")) == to_multiset(
        expected_states
    )
    assert to_multiset(release_parked_orphans(store, REVIEWS, "later")) == to_multiset(
        expected_states[2:]
    )
    assert to_multiset(store.read(REVIEWS).select("review_id")) == to_multiset([["r1"]])
    reasons_df = store.quarantine(REVIEWS).read().select("review_id", "reason")
    assert to_multiset(reasons_df) == to_multiset([("r2", "null_required")])
    assert to_multiset(
        get_parked_table(store, REVIEWS).read().select("review_id")
    ) == to_multiset([["r3"]])
