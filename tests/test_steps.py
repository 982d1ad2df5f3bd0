"""Test individual steps and checks against hand-written results. Invalid records are synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from orderloom.plans import steps
from orderloom.plans.consistency import double_charge_suspects
from orderloom.plans.profiling import export_lateness
from orderloom.plans.rehearsals import backup_round_trip
from orderloom.plans.satisfaction import review_answer_times
from orderloom.sources.store import ParquetStore
from tests import odd_data
from tests.helpers import to_multiset, order

PAYMENT_RECORDS = [
    (1, "o1", "abc", "card", "3.5", "12,90"),
    (2, "o1", "0", "slip", "1", "50.00"),
    (3, "o1", "NA", "card", None, ""),
]
NEW_YEAR = datetime(2018, 1, 1)


def make_stored_review(review_id, order_id="o1", score=5, title=None, wait=None):
    answered_at = None if wait is None else NEW_YEAR + timedelta(seconds=wait)
    return review_id, order_id, score, title, None, date(2018, 1, 1), answered_at


def test_fill_defaults_fills_only_missing_numbers(spark, tmp_path):
    result = steps.fill_defaults(
        spark, odd_data.write(tmp_path, export_payments=PAYMENT_RECORDS)
    )
    expected = [(1, None, None, None, True), (2, 0, 1, 50, False), (3, 0, 0, 0, False)]
    assert to_multiset(result) == to_multiset(expected)


def test_dedup_does_not_treat_malformed_sequence_as_duplicate(spark, tmp_path):
    data_dir = odd_data.write(tmp_path, export_payments=PAYMENT_RECORDS)
    assert to_multiset(steps.dedup_composite_key(spark, data_dir)) == to_multiset(
        [
            (1, "o1", None, "card", None, None, True, 1),
            (2, "o1", 0, "slip", 1, Decimal("50.00"), False, 2),
        ]
    )


def test_export_lateness_ignores_late_duplicates(spark, tmp_path):
    purchase_days = [
        ("o1", "01"),
        ("o2", "10"),
        ("o3", "07"),
        ("o1", "01"),
        ("o2", "30"),
        ("o4", "10"),
    ]
    records = [
        (n, *order(order_id, purchased=f"2018-01-{day}"))
        for n, (order_id, day) in enumerate(purchase_days)
    ]
    result = export_lateness(spark, odd_data.write(tmp_path, export_orders=records))
    assert to_multiset(result) == to_multiset([(0, 3, 0), (3, 1, 2)])


def test_double_charge_check_flags_only_identical_positive_charges_per_order(
    spark, tmp_path
):
    charges = [("o1", "card", 1, "9.90")] * 3
    charges += [("o1", "card", 2, "9.90"), ("o2", "card", 1, "9.90")]
    charges += [("o1", "voucher", 1, "5.00"), ("o1", "card", 1, "0.00")] * 2
    rows = [
        (order_id, n, *payment_fields, Decimal(value))
        for n, (order_id, *payment_fields, value) in enumerate(charges, 1)
    ]
    result = double_charge_suspects(
        spark, odd_data.write(tmp_path, stored_payments=rows)
    )
    assert to_multiset(result) == to_multiset(
        [("o1", "card", 1, Decimal("9.90"), 3, 1, Decimal("19.80"))]
    )


def test_answer_times_exclude_unanswered_reviews(spark, tmp_path):
    rows = [make_stored_review(f"r{n}", wait=n * 60) for n in range(11)]
    rows += [
        make_stored_review("a"),
        make_stored_review("b", score=1),
        make_stored_review("c", score=2, wait=7),
    ]
    result = review_answer_times(spark, odd_data.write(tmp_path, stored_reviews=rows))
    assert to_multiset(result) == to_multiset([(5, 11, 300, 540), (2, 1, 7, 7)])


def test_backup_round_trip_does_not_restore_orphans_or_null_marker_strings(
    spark, tmp_path
):
    orders = [("o1", "c1", "delivered", NEW_YEAR, None, None, None, NEW_YEAR)]
    reviews = [
        make_stored_review("a", title='a "b",\nc'),
        make_stored_review("b", title="NA"),
    ]
    reviews += [make_stored_review("c", order_id="unknown")]
    data_dir = odd_data.write(tmp_path, stored_orders=orders, stored_reviews=reviews)
    assert to_multiset(backup_round_trip(spark, data_dir)) == to_multiset(
        [
            ("orders", "loaded", 1, 1),
            ("payments", "empty", 0, 0),
            ("reviews", "loaded", 3, 1),
        ]
    )


def test_create_tables_reads_from_catalog(spark, data_dirs, monkeypatch):
    monkeypatch.setattr(ParquetStore, "register", lambda store, database: None)
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        steps.create_tables(spark, data_dirs["empty"])
