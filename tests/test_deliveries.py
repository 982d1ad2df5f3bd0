"""Test the inbox jobs against the sequential reference CSV parser and delivery loader."""

from decimal import Decimal

import pytest

from orderloom.plans import deliveries
from orderloom.session import settings, run_concurrently, create_local_df
from orderloom.sources import csv_records, inbox
from orderloom.sources.dataset import INBOX_SCHEMA, Dataset
from orderloom.streaming.landing import LandingZone, stream_inbox_landing
from orderloom.streaming.runner import StreamOptions
from orderloom.tables import ORDERS, TABLES
from tests import odd_data
from tests.golden import write_export
from tests.helpers import to_multiset, read_parquet_rows, get_physical_plan
from tests.plain_python import TABLES_BY_NAME, load_deliveries_in_order, parse_file


@pytest.fixture(params=["shop", "odd", "empty"])
def data_dir(request, data_dirs, tmp_path, monkeypatch):
    if request.param != "odd":
        return data_dirs[request.param]
    request.getfixturevalue("like_a_cluster")
    monkeypatch.setattr(inbox, "CHUNK_RECORDS", 2)
    monkeypatch.setattr("orderloom.operators.claims.CLAIMS_PER_RANGE", 20)
    return odd_data.write(tmp_path, inbox_files=odd_data.inbox(seed=3, deliveries=150))


def parse_inbox_files(data_dir):
    return [
        (file_id, entity, *parse_file(TABLES_BY_NAME[entity], text))
        for file_id, _, entity, text in read_parquet_rows(data_dir, "inbox_files")
        if entity in TABLES_BY_NAME
    ]


def test_file_check_matches_reference(spark, data_dir):
    expected = [(*file[:3], *file[3]) for file in parse_inbox_files(data_dir)]
    assert to_multiset(deliveries.csv_file_check(spark, data_dir)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("name", TABLES_BY_NAME)
def test_typed_records_match_reference(spark, data_dir, name):
    expected = [
        (
            file_id,
            row_number,
            *(float(value) if isinstance(value, Decimal) else value for value in row),
        )
        for file_id, entity, _, _, rows in parse_inbox_files(data_dir)
        if entity == name
        for row_number, row in enumerate(rows or [], start=1)
    ]
    assert to_multiset(
        getattr(deliveries, f"csv_read_{name}")(spark, data_dir)
    ) == to_multiset(expected)


def test_backlog_load_matches_sequential_loads(spark, data_dir):
    rows_by_table = {
        table: read_parquet_rows(data_dir, f"stored_{table.name}") for table in TABLES
    }
    expected = load_deliveries_in_order(
        read_parquet_rows(data_dir, "inbox_files"), rows_by_table
    )
    dataset = Dataset(spark, data_dir)
    store = dataset.clone_store()
    outcomes_df = deliveries.load_backlog(store, dataset.delivered_chunks(), "backlog")
    assert to_multiset(outcomes_df) == to_multiset(expected)
    for table in TABLES:
        assert to_multiset(store.read(table)) == to_multiset(rows_by_table[table])


def test_landing_stream_matches_reference(spark, data_dir):
    expected = []
    for table in TABLES:
        files = [
            rows
            for _, entity, _, _, rows in parse_inbox_files(data_dir)
            if entity == table.name
        ]
        order_ids = [
            row[table.columns.index("order_id")] for rows in files for row in rows or []
        ]
        counts = (
            len(files),
            files.count(None),
            files.count([]),
            len(order_ids),
            len(set(order_ids) - {None}),
        )
        expected += [(table.name, *counts)] if files else []
    assert to_multiset(stream_inbox_landing(spark, data_dir)) == to_multiset(expected)


def test_edge_case_inbox_covers_all_verdicts_and_outcomes():
    files = odd_data.inbox(seed=3, deliveries=150)
    outcomes = load_deliveries_in_order(files, {table: [] for table in TABLES})
    assert len({(entity, outcome) for _, entity, outcome, _ in outcomes}) == 14
    assert (
        len(
            {
                parse_file(TABLES_BY_NAME[e], text)[0]
                for _, _, e, text in files
                if e in TABLES_BY_NAME
            }
        )
        == 7
    )


def test_rejected_delivery_does_not_reserve_keys_and_rerun_is_idempotent(spark, store):
    header = ",".join(ORDERS.required_columns)
    format_line = "\no{},c,new,2018-01-01,2018-02-01".format
    overlapping_files = [
        (n, n, "orders", header + format_line(n) + format_line(n + 1)) for n in range(5)
    ]
    chunks_df = inbox.split_files(
        create_local_df(spark, overlapping_files, INBOX_SCHEMA)
    )
    for _ in range(2):
        loaded_df = deliveries.load_backlog(store, chunks_df, "backlog").filter(
            "outcome = 'loaded'"
        )
        assert to_multiset(loaded_df.select("delivery_id")) == to_multiset(
            [[0], [2], [4]]
        )
        assert store.read(ORDERS).count() == 6


def test_concurrent_jobs_split_in_memory_files_consistently(spark, monkeypatch):
    monkeypatch.setattr(inbox, "CHUNK_RECORDS", 1)
    header = ",".join(ORDERS.required_columns)
    format_line = "o{}-{},c,new,2018-01-01,2018-02-01".format
    records = {n: [format_line(n, chunk) for chunk in range(5)] for n in range(500)}
    files = [(n, n, "orders", "\n".join([header, *records[n]])) for n in records]
    expected = to_multiset(
        (n, header, *record) for n in records for record in enumerate(records[n])
    )
    chunks_df = inbox.split_files(create_local_df(spark, files, INBOX_SCHEMA))
    select_exprs = (
        "file_id",
        "array_join(header, ',')",
        "chunk",
        "array_join(records, ';')",
    )
    for _ in range(3):
        results = run_concurrently(
            spark, lambda _: to_multiset(chunks_df.selectExpr(*select_exprs)), range(4)
        )
        assert list(results.values()) == [expected] * 4


def test_watched_files_are_ingested_once_or_quarantined(spark, folder, tmp_path):
    zone = LandingZone(folder / "zone")
    options = StreamOptions((folder / "progress").path)
    for delivery, replacement in [("7", ()), ("8", ("55.10", "junk")), ("drafts", ())]:
        (tmp_path / "deliveries" / delivery).mkdir(parents=True)
        write_export(tmp_path / "deliveries" / delivery, *replacement)
        zone.watch(folder / "deliveries", options).awaitTermination()
    assert to_multiset(zone.summary()) == to_multiset(
        [
            ("orders", 2, 0, 0, 12, 5),
            ("payments", 2, 1, 0, 11, 5),
            ("reviews", 2, 0, 0, 24, 8),
        ]
    )
    [quarantined] = zone.set_aside.read().collect()
    assert (quarantined.delivery_id, quarantined.entity, quarantined.reason) == (
        8,
        "payments",
        "bad_number",
    )
    invalid_files_df = deliveries.csv_file_check(spark, str(tmp_path)).filter(
        "verdict != 'ok'"
    )
    assert to_multiset(invalid_files_df.select("file_id")) == to_multiset(
        [[quarantined.file_id]]
    )


def test_files_on_disk_are_split_and_parsed_like_inbox_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "CHUNK_LINES", 2)
    files = [
        file
        for file in odd_data.inbox(seed=3, deliveries=25)
        if file[2] in TABLES_BY_NAME
    ]
    expected_verdicts, expected_reviews = [], []
    for _, delivery_id, entity, text in [*files, (0, 9_999, "reviews", "")]:
        path = tmp_path / "deliveries" / str(delivery_id) / f"{entity}.csv"
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes((text or "").encode())
        file_id = 3 * delivery_id + TABLES.index(TABLES_BY_NAME[entity]) + 1
        verdict, counts, rows = parse_file(TABLES_BY_NAME[entity], text)
        expected_verdicts.append((file_id, entity, verdict, *counts))
        if entity == "reviews":
            expected_reviews += [
                (file_id, n, *row) for n, row in enumerate(rows or [], start=1)
            ]
    assert expected_verdicts[-1][2] == "no_header"
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "20k",
        "spark.sql.files.openCostInBytes": "0",
    }
    with settings(spark, split_conf):
        verdicts_df = deliveries.csv_file_check(spark, str(tmp_path))
        reviews_df = deliveries.csv_read_reviews(spark, str(tmp_path))
    assert (to_multiset(verdicts_df), to_multiset(reviews_df)) == (
        to_multiset(expected_verdicts),
        to_multiset(expected_reviews),
    )


def test_read_splits_file_content_only_once(spark, data_dirs):
    assert "content" not in get_physical_plan(
        deliveries.csv_read_reviews(spark, data_dirs["shop"])
    )
