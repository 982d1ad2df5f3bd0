"""Test atomic table writes, the catalog, monthly partitions, the SQL store and scratch space."""

import os
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import assert_true, col

from orderloom.operators.cleaning import select_valid_rows
from orderloom.session import settings
from orderloom.sources.dataset import Dataset
from orderloom.sources.folders import Location, create_scratch_folder
from orderloom.sources.monthly_folders import MonthPartitionedOrders
from orderloom.sources.parquet_table import ParquetTable
from orderloom.sources.sql_store import PASSWORD_ENV_VAR, JdbcSettings, build_table_ddl
from orderloom.sources.store import ParquetStore
from orderloom.tables import ORDERS, PAYMENTS
from tests.helpers import to_multiset, order, make_raw_records


def orders(spark, *records):
    return select_valid_rows(make_raw_records(spark, ORDERS, *records), ORDERS)


def read_ids(table):
    return sorted(row.id for row in table.read().collect())


def test_writes_are_idempotent_per_batch_name(spark, folder):
    table = ParquetTable(folder / "t", "id bigint")
    assert read_ids(table) == []
    for _ in range(2):
        table.append(spark.range(2), "first")
    snapshot_df = table.read()
    for _ in range(2):
        table.replace(table.read().selectExpr("id + 10 AS id"), "second")
        table.append(spark.range(1), "third")
        table.append(spark.range(2), "first")
    assert read_ids(table) == [0, 10, 11]
    assert to_multiset(snapshot_df) == to_multiset([[0], [1]])


@pytest.mark.parametrize("change", [ParquetTable.append, ParquetTable.replace])
def test_failed_write_leaves_table_unchanged(spark, folder, change):
    table = ParquetTable(folder / "t", "id bigint")
    table.append(spark.range(2), "first")
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "made-up failure").isNull()
    )
    with pytest.raises(Exception, match="made-up failure|TASK_WRITE_FAILED"):
        change(table, failing_df, "second")
    assert read_ids(table) == [0, 1]


@pytest.mark.parametrize("name", ["", "_hidden", "../up", "a=b", "a*"])
def test_rejects_invalid_batch_names(spark, folder, name):
    table = ParquetTable(folder / "t", "id bigint")
    table.append(spark.range(1), "first")
    with pytest.raises(ValueError, match="batch name"):
        table.append(spark.range(1), name)


def test_compaction_limits_batch_count_and_skips_large_batches(
    spark, folder, monkeypatch
):
    monkeypatch.setattr("orderloom.sources.parquet_table.MAX_BATCHES", 4)
    spark.range(-3, 0).write.parquet((folder / "base").path)
    table = ParquetTable(folder / "t", "id bigint", [(folder / "base").path])
    table.append(spark.range(14, 50_000), "large")
    large_batch_path = table.find("large").path
    for batch_id in [*range(14), 0, 7]:
        table.append(spark.range(batch_id, batch_id + 1, 1, 1), f"batch-{batch_id}")
        table.compact()
        assert len(table.batches()) <= 4
    reopened_table = ParquetTable(table.root, table.schema, table.base)
    assert read_ids(reopened_table) == list(range(-3, 50_000))
    assert large_batch_path in reopened_table.paths()


def test_mysql_write_options_enable_batched_inserts():
    options = JdbcSettings("jdbc:mysql://localhost/shop").write_options
    assert (options["rewriteBatchedStatements"], options["batchsize"]) == (
        "true",
        "5000",
    )
    assert (
        "rewriteBatchedStatements"
        not in JdbcSettings("jdbc:derby:memory:x").write_options
    )


def test_writes_to_clone_do_not_modify_source_store(spark, store):
    store.table(ORDERS).append(orders(spark, order("o1")), "first")
    clone = Dataset(spark, store.root.path).clone_store()
    clone.table(ORDERS).append(orders(spark, order("o2")), "second")
    assert clone.read(ORDERS).count() == 2
    clone.table(ORDERS).replace(orders(spark, order("o3")), "third")
    assert [s.read(ORDERS).first().order_id for s in (store, clone)] == ["o1", "o3"]


def test_catalog_reflects_store_writes_and_drop_preserves_data(spark, tmp_path):
    store = ParquetStore(spark, os.path.relpath(tmp_path / "the shop's"))
    table = store.table(ORDERS)
    steps = [(table.append, "a", 1), (table.append, "b", 2), (table.replace, "c", 1)]
    for write, name, expected_count in steps:
        write(orders(spark, order(name)), name)
        store.register("catalog_test")
        assert spark.table("catalog_test.orders").count() == expected_count
    spark.sql("DROP DATABASE catalog_test CASCADE")
    assert table.read().count() == 1


def test_refresh_rewrites_only_affected_partitions_despite_interruptions(
    spark, folder, monkeypatch
):
    def list_partition_files(month):
        return sorted(Path(folder.path, f"t/purchase_month={month}").glob("*"))

    table = MonthPartitionedOrders(folder / "t")
    stored_records = [
        order(f"o{month}", purchased=f"2018-0{month}-05") for month in (1, 2, 3)
    ]
    table.create(orders(spark, *stored_records))
    unaffected_files = list_partition_files("2018-03-01")
    incoming_df = orders(
        spark,
        order("o1", purchased="2018-02-09"),
        stored_records[2],
        order("o4", purchased="2018-04-01"),
    )
    original_move = Location.move_to

    def move_then_fail(source, target):
        original_move(source, target)
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(Location, "move_to", move_then_fail)
        for _ in range(5):
            with pytest.raises(InterruptedError):
                table.refresh(incoming_df, "fix")
    assert table.refresh(incoming_df, "fix") == [
        "2018-01-01",
        "2018-02-01",
        "2018-04-01",
    ]
    expected_months = {"o1": 2, "o2": 2, "o3": 3, "o4": 4}
    assert to_multiset(
        table.read().select("order_id", "purchase_month")
    ) == to_multiset(
        (order_id, date(2018, month, 1)) for order_id, month in expected_months.items()
    )
    assert (list_partition_files("2018-01-01"), list_partition_files("2018-03-01")) == (
        [],
        unaffected_files,
    )
    assert table.refresh(incoming_df, "again") == []


def test_jdbc_task_retries_do_not_commit_duplicate_rows(spark, sql_store, monkeypatch):
    original_write = DataFrameWriter.jdbc
    write_counts = [2, 1]

    def write_repeatedly(*args):
        for _ in range(write_counts.pop(0)):
            original_write(*args)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_repeatedly)
    df = orders(
        spark, *map(order, ["!", "4000", "4000 ", "7fff", "c", "Z", "é", "😀" * 50])
    )
    sql_store.commit(ORDERS, sql_store.stage(ORDERS, df), "first", {"rows": 8})
    assert to_multiset(sql_store.read(ORDERS)) == to_multiset(df)
    assert sql_store.committed(ORDERS, "first") == {"rows": 8}
    assert sql_store.committed(ORDERS, "other") is None


def test_sql_store_commits_rows_and_batch_metadata_atomically(spark, sql_store):
    sql_store.commit(
        ORDERS, sql_store.stage(ORDERS, orders(spark, order("o1"))), "same", {}
    )
    with pytest.raises(Exception, match="duplicate key"):
        sql_store.commit(
            ORDERS, sql_store.stage(ORDERS, orders(spark, order("o2"))), "same", {}
        )
    assert sql_store.read(ORDERS).count() == 1


def test_mysql_ddl_includes_column_types_and_key_constraints():
    assert build_table_ddl(PAYMENTS, "mysql").split(", ") == [
        "order_id VARCHAR(50) NOT NULL",
        "payment_sequential INT NOT NULL",
        "payment_type VARCHAR(20) NOT NULL",
        "payment_installments INT NOT NULL",
        "payment_value DECIMAL(10,2) NOT NULL",
        "PRIMARY KEY (order_id",
        "payment_sequential)",
        "FOREIGN KEY (order_id) REFERENCES orders (order_id)",
    ]


def test_jdbc_settings_load_from_session_and_omit_password_from_repr(
    spark, monkeypatch
):
    # The URL and credentials are dummy test values.
    monkeypatch.setenv(PASSWORD_ENV_VAR, "made-up-password")
    conf = {
        "spark.orderloom.jdbc.url": "jdbc:mysql://db.example/shop",
        "spark.orderloom.jdbc.user": "u",
    }
    assert JdbcSettings.from_session(spark) is None
    with settings(spark, conf):
        jdbc_settings = JdbcSettings.from_session(spark)
    assert jdbc_settings.login == {"user": "u", "password": "made-up-password"}
    assert "made-up-password" not in repr(jdbc_settings)


def test_scratch_folder_is_created_under_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    scratch_folder = create_scratch_folder(spark, "test")
    assert scratch_folder.path.startswith(
        checkpoint_dir or spark.sparkContext.getCheckpointDir()
    )
    assert scratch_folder.exists()


def test_local_fallbacks_are_rejected_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_session = SimpleNamespace(conf={}, sparkContext=mock_context)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_session, "test")
    with pytest.raises(ValueError, match="jdbc.url"):
        JdbcSettings.embedded(mock_session)
