"""Test that archiving and compaction preserve all rows, even when interrupted or rerun."""

from datetime import UTC, datetime
from pathlib import Path

import pytest

from orderloom.cli import main
from orderloom.operators.cleaning import select_valid_rows
from orderloom.plans.upkeep import (
    CUTOFF_SETTING,
    archive_old_orders,
    archive_orders,
    compact_store,
)
from orderloom.session import settings
from orderloom.sources.folders import Location
from orderloom.sources.parquet_table import ParquetTable
from orderloom.sources.store import ParquetStore
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, TABLES
from tests.helpers import (
    to_multiset,
    connect_duckdb,
    order,
    make_raw_records,
    make_review,
)

CUTOFF = datetime(2018, 1, 1)


class InjectedFailure(Exception):
    """Raised by tests to simulate a failure during a commit."""


@pytest.fixture
def archive(spark, tmp_path):
    return ParquetStore(spark, str(tmp_path / "archive"))


@pytest.fixture
def shop(store):
    old_order = order("old", purchased="2017-12-31 23:59:59")
    new_order = order("new", purchased="2018-01-01")
    add(store, ORDERS, "first", old_order, new_order)
    add(
        store,
        PAYMENTS,
        "first",
        make_payment("old", "1"),
        make_payment("new", "1"),
        make_payment("OLD", "1"),
    )
    add(
        store,
        REVIEWS,
        "first",
        make_review("r1", "old", created="2018-06-01"),
        make_review("r2", "new"),
    )
    return store


def make_payment(order_id, sequence):
    return order_id, sequence, "voucher", "1", "9.90"


def add(store, table, batch_id, *records):
    store.table(table).append(
        select_valid_rows(make_raw_records(store.spark, table, *records), table),
        batch_id,
    )


def read_order_ids(store):
    return [
        sorted(row.order_id for row in store.read(table).collect()) for table in TABLES
    ]


def inject_commit_failure(monkeypatch, root):
    original_move_to = Location.move_to

    def move_or_fail(source, target):
        if target.path.startswith(root.path):
            raise InjectedFailure
        original_move_to(source, target)

    monkeypatch.setattr(Location, "move_to", move_or_fail)


def list_parquet_files(table):
    return set(Path(table.root.path).rglob("*.parquet"))


def make_batched_df(spark, num_rows, num_batches):
    return spark.range(0, num_rows, 1, 2).selectExpr(
        "xxhash64(id) AS id", f"id % {num_batches} AS batch"
    )


def test_archive_cascades_to_child_rows_and_is_idempotent(
    shop, archive, unusual_session
):
    path_args = ["--store", shop.root.path, "--to", archive.root.path]
    shop.register("archived_shop")
    assert (
        main(
            [
                "archive",
                *path_args,
                "--before",
                "2018-01-01",
                "--database",
                "archived_shop",
            ]
        )
        == 0
    )
    assert to_multiset(
        shop.spark.table("archived_shop.orders").select("order_id")
    ) == to_multiset([["new"]])
    assert not any(archive_orders(shop, archive, CUTOFF).values())
    assert read_order_ids(archive) == [["old"], ["old"], ["old"]]
    assert read_order_ids(shop) == [["new"], ["OLD", "new"], ["new"]]


@pytest.mark.parametrize("where", ["archive/payments", "store/reviews", "store/orders"])
def test_archive_retry_completes_and_includes_late_arriving_rows(
    shop, archive, folder, where
):
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InjectedFailure):
        inject_commit_failure(monkeypatch, folder / where)
        archive_orders(shop, archive, CUTOFF)
    store_ids = read_order_ids(shop)
    archive_ids = read_order_ids(archive)
    assert "old" in store_ids[0] and "old" in archive_ids[0]
    assert all(
        "old" in in_store + in_archive
        for in_store, in_archive in zip(store_ids, archive_ids)
    )

    add(shop, PAYMENTS, "late", make_payment("old", "2"))
    archive_orders(shop, archive, CUTOFF)
    assert read_order_ids(archive) == [["old"], ["old", "old"], ["old"]]
    assert read_order_ids(shop) == [["new"], ["OLD", "new"], ["new"]]


def test_archive_rejects_same_location_and_timezone_aware_cutoff(spark, store, archive):
    with pytest.raises(ValueError, match="other than the store"):
        archive_orders(store, ParquetStore(spark, f"file:{store.root}/"), CUTOFF)
    with pytest.raises(ValueError, match="zone"):
        archive_orders(store, archive, CUTOFF.replace(tzinfo=UTC))


def test_archive_cutoff_is_configurable(spark, data_dirs):
    with settings(spark, {CUTOFF_SETTING: "2100-01-01"}):
        summary_df = archive_old_orders(spark, data_dirs["shop"])
    assert {row.location for row in summary_df.filter("order_rows > 0").collect()} == {
        "archive"
    }


@pytest.mark.parametrize("file_bytes", [80_000, 400_000])
def test_compaction_merges_small_files_to_target_size_and_skips_large_files(
    spark, folder, file_bytes
):
    table = ParquetTable(folder / "t", "id bigint")
    table.append(make_batched_df(spark, 60_000, 1).drop("batch"), "large")
    large_files = list_parquet_files(table)
    for _ in range(2):
        table.append_batches(make_batched_df(spark, 120_000, 20), "batch")
    staged_files = set(Path(table.root.path, "_staging").rglob("*.parquet"))
    checksum_exprs = ["count(*)", "sum(CAST(id AS decimal(28,0)))"]
    [checksum_before] = table.read().selectExpr(*checksum_exprs).collect()

    assert table.merge_small_files(file_bytes) == []
    files_after = list_parquet_files(table) - staged_files
    assert large_files < files_after and len(files_after) == table.file_count() < 42
    assert all(
        0.4 < path.stat().st_size / file_bytes < 1.6
        for path in files_after - large_files
    )
    table.merge_small_files(file_bytes)
    assert list_parquet_files(table) - staged_files == files_after
    assert (
        table.read().selectExpr(*checksum_exprs).collect() == [checksum_before]
        and checksum_before[0] == 180_000
    )


def test_failed_compaction_preserves_data_and_allows_later_appends(spark, folder):
    table = ParquetTable(folder / "t", "id bigint")
    table.append_batches(spark.range(6).selectExpr("id", "id % 3 AS batch"), "batch")
    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(InjectedFailure):
        inject_commit_failure(monkeypatch, table.root)
        table.merge_small_files()
    assert to_multiset(table.read()) == to_multiset(spark.range(6))
    table.merge_small_files()
    table.append(spark.range(6, 7), "later")
    table.append(spark.range(3), "0")
    assert to_multiset(table.read()) == to_multiset(spark.range(7))


def test_compaction_supersedes_files_from_other_runs_without_deleting_them(shop):
    add(shop, PAYMENTS, "late", make_payment("old", "2"))
    files_before = list_parquet_files(shop)
    ids_before = read_order_ids(shop)
    assert main(["compact", "--store", shop.root.path]) == 0
    assert [shop.table(table).file_count() for table in TABLES] == [1, 1, 1]
    assert read_order_ids(shop) == ids_before and files_before < list_parquet_files(
        shop
    )


@pytest.mark.parametrize("data", ["shop", "odd", "empty"])
def test_compaction_preserves_all_rows_with_a_matching_order(
    spark, data_dirs, data, like_a_cluster
):
    result = compact_store(spark, data_dirs[data]).collect()
    assert [row.entity for row in result] == [table.name for table in TABLES]
    with connect_duckdb(data_dirs[data]) as connection:
        for row in result:
            [(quarter_count, row_count)] = connection.sql(
                f"""SELECT count(DISTINCT date_trunc('quarter', bought)), count(*)
                    FROM stored_{row.entity} JOIN (
                        SELECT order_id, order_purchase_timestamp AS bought FROM stored_orders
                    ) USING (order_id)"""
            ).fetchall()
            assert row.rows_before == row.rows_after == row.rows_identical == row_count
            assert row.files_before >= row.batches == quarter_count
            assert row.files_after == min(row_count, 1)
