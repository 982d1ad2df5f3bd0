"""Test that approximate results stay within their documented error bounds."""

from collections import Counter, defaultdict

import pytest

from orderloom.functions.fields import MISSING_TOKENS
from orderloom.plans import estimates
from orderloom.tables import TABLES
from tests.helpers import read_parquet_rows

MISSING_VALUES = {None, *MISSING_TOKENS}


@pytest.fixture(params=["large shop", "odd", "empty"])
def data_dir(request, data_dirs, data_root):
    return data_dirs.get(request.param, str(data_root / "sf0.1"))


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_distinct_values_per_column(spark, data_dir):
    expected = {}
    for table in TABLES:
        rows = read_parquet_rows(data_dir, f"export_{table.name}")
        for column_index, name in enumerate(table.columns, start=1):
            values = [
                row[column_index]
                for row in rows
                if row[column_index] not in MISSING_VALUES
            ]
            expected[table.name, name] = len(values), approx_count(len(set(values)))
    actual = estimates.approx_distinct_profile(spark, data_dir).collect()
    assert {row[:2]: row[2:] for row in actual} == expected


def test_monthly_and_cumulative_customer_counts(spark, data_dir):
    customers_by_month = defaultdict(list)
    seen_customers = set()
    expected = {}
    for _, customer_id, _, purchased_at, *_ in read_parquet_rows(
        data_dir, "stored_orders"
    ):
        customers_by_month[purchased_at.date().replace(day=1)].append(customer_id)
    for month, customers in sorted(customers_by_month.items()):
        seen_customers.update(customers)
        expected[month] = (
            len(customers),
            approx_count(len(set(customers))),
            approx_count(len(seen_customers)),
        )
    actual = estimates.approx_monthly_customers(spark, data_dir).collect()
    assert {row[0]: row[1:] for row in actual} == expected


def test_payment_quantiles(spark, data_dir):
    values_by_method = defaultdict(list)
    for _, _, method, _, value in read_parquet_rows(data_dir, "stored_payments"):
        values_by_method[method].append(value)
    actual = estimates.approx_payment_quantiles(spark, data_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (m, p) for m in values_by_method for p in (50, 90, 99)
    )
    for method, percentile, n, estimate in actual:
        ranks = [
            rank
            for rank, value in enumerate(sorted(values_by_method[method]), 1)
            if value == estimate
        ]
        assert n == len(values_by_method[method])
        assert any(abs(rank - n * percentile / 100) <= 0.002 * n + 1 for rank in ranks)


def test_heavy_hitter_keys(spark, data_dir):
    actual = estimates.approx_heavy_keys(spark, data_dir).collect()
    for table, name in estimates.HEAVY_KEY_COLUMNS.items():
        rows = read_parquet_rows(data_dir, f"stored_{table.name}")
        counts, n = Counter(row[table.columns.index(name)] for row in rows), len(rows)
        reported = {row.key_id: row for row in actual if row.entity == table.name}
        assert {key for key in counts if counts[key] > 0.002 * n} <= set(reported)
        for key, row in reported.items():
            assert counts[key] >= 0.001 * n
            assert row.table_rows == n
            assert abs(row.rows_estimate - counts[key]) <= 0.001 * n


def test_approx_orphan_detection(spark, data_dir):
    known_order_ids = {row[0] for row in read_parquet_rows(data_dir, "stored_orders")}
    known_order_ids |= {row[1] for row in read_parquet_rows(data_dir, "export_orders")}
    known_order_ids -= MISSING_VALUES
    orphans = {
        (
            entity,
            row[0],
            None if row[order_id_index] in MISSING_VALUES else row[order_id_index],
        )
        for entity, order_id_index in (("payments", 1), ("reviews", 2))
        for row in read_parquet_rows(data_dir, f"export_{entity}")
        if row[order_id_index] not in known_order_ids
    }
    flagged = list(
        map(tuple, estimates.approx_orphan_screen(spark, data_dir).collect())
    )
    missed_order_ids = {order_id for _, _, order_id in orphans.difference(flagged)}
    assert Counter(flagged) == Counter(
        row for row in orphans if row[2] not in missed_order_ids
    )
    assert None not in missed_order_ids
    assert len(missed_order_ids) <= max(3, 0.03 * len({row[2] for row in orphans}))
