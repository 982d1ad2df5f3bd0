"""Streams give the same result wherever batches are cut, and when they stop in mid-batch."""

import sys

import pytest
from pyspark.errors import StreamingQueryException

from orderloom.operators.cleaning import select_valid_rows
from orderloom.session import settings
from orderloom.sources.parquet_table import ParquetTable
from orderloom.streaming import live_reports, loads, matching, results_sql
from orderloom.streaming.replay import BATCHES_SETTING, replay
from orderloom.streaming.runner import STATE_SETTINGS, StreamOptions, read_file_stream
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    order,
    make_raw_records,
    make_review,
)


class StreamingInbox:
    """A watched folder into which a test drops raw records at positions of its choice."""

    def __init__(self, folder, table):
        self.spark = folder.spark
        self.table = table
        self.path = (folder / table.name).make().path
        self.stream = read_file_stream(self.spark, self.path, table.raw_schema)

    def drop(self, first_position, *records):
        rows = make_raw_records(self.spark, self.table, *records)
        placed = rows.withColumn("row_pos", rows.row_pos + first_position - 1)
        placed.write.parquet(self.path, "append")


@pytest.mark.parametrize(
    "job",
    [
        loads.stream_payments_load,
        matching.stream_reviews_await_orders,
        live_reports.stream_status_report,
        live_reports.stream_daily_orders,
    ],
)
def test_a_stop_after_every_write_loses_and_repeats_nothing(
    spark, data_dirs, monkeypatch, job
):
    stops = []

    def stopping_after(write):
        def write_and_stop(table, rows, batch):
            is_new = batch != "first-start" and not table.find(batch)
            write(table, rows, batch)
            if is_new:
                stops.append(batch)
                raise InterruptedError("made-up stop")

        return write_and_stop

    def replay_with_restarts(start_job, *tables):
        def start_until_done(*arguments):
            while True:
                query = start_job(*arguments)
                try:
                    query.awaitTermination()
                    return query
                except StreamingQueryException as error:
                    assert "made-up stop" in str(error)

        replay(start_until_done, *tables)

    monkeypatch.setattr(ParquetTable, "append", stopping_after(ParquetTable.append))
    monkeypatch.setattr(ParquetTable, "replace", stopping_after(ParquetTable.replace))
    monkeypatch.setattr(sys.modules[job.__module__], "replay", replay_with_restarts)
    with settings(spark, {BATCHES_SETTING: "2", "spark.sql.shuffle.partitions": "2"}):
        result = job(spark, data_dirs["faulty"])
    assert len(set(stops)) == 2
    assert_matches_sql(
        result, getattr(results_sql, job.__name__.upper()), data_dirs["faulty"]
    )


def test_a_running_load_lets_a_rejected_first_record_decide(spark, store, folder):
    inbox = StreamingInbox(folder, ORDERS)
    options = StreamOptions((folder / "progress").path, interval="1 second")
    query = loads.start_load(store, ORDERS, inbox.stream, options)
    try:
        inbox.drop(10, order("o1", purchased="junk"), order("o2", "shipped"))
        query.processAllAvailable()
        inbox.drop(1, order("o1"), order("o2"), order("o3"))
        query.processAllAvailable()
        assert "rocksdb" in str(query.recentProgress)
    finally:
        query.stop()
    statuses = store.read(ORDERS).select("order_id", "order_status")
    assert to_multiset(statuses) == to_multiset(
        [("o2", "shipped"), ("o3", "delivered")]
    )
    rejected = (10, *order("o1", purchased="junk"), "null_required")
    assert to_multiset(store.quarantine(ORDERS).read()) == to_multiset([rejected])
    assert [spark.conf.get(name, None) for name in STATE_SETTINGS] == [None] * len(
        STATE_SETTINGS
    )


def test_streamed_payments_are_quarantined_with_their_reason(spark, store, folder):
    store.table(ORDERS).append(
        select_valid_rows(make_raw_records(spark, ORDERS, order("o1")), ORDERS), "first"
    )
    inbox = StreamingInbox(folder, PAYMENTS)
    junk = ("o1", "1", "card", "1", "made-up junk")
    inbox.drop(
        1, junk, junk, ("o1", "1.0", "slip"), ("o1", "1", "card"), ("o2", "1", "card")
    )
    options = StreamOptions((folder / "progress").path)
    loads.start_load(store, PAYMENTS, inbox.stream, options).awaitTermination()
    assert to_multiset(store.read(PAYMENTS)) == to_multiset([("o1", 1, "slip", 0, 0)])
    reasons = store.quarantine(PAYMENTS).read().select("row_pos", "reason")
    assert to_multiset(reasons) == to_multiset(
        [(1, "bad_number"), (2, "bad_number"), (5, "orphan")]
    )


def test_an_older_correction_that_comes_later_moves_no_order(spark, folder):
    stored = select_valid_rows(
        make_raw_records(spark, ORDERS, order("o1", "created")), ORDERS
    )
    job = live_reports.StatusReport(folder / "job", stored)
    inbox = StreamingInbox(folder, ORDERS)
    for position, records, expected in [
        (50, [order("o1", "shipped")], {"shipped": 1}),
        (
            20,
            [order("o1", "approved"), order("o2", "approved")],
            {"shipped": 1, "approved": 1},
        ),
        (
            90,
            [order("o1", "created"), order("o2", "x" * 21)],
            {"created": 1, "approved": 1},
        ),
    ]:
        inbox.drop(position, *records)
        job.start(
            inbox.stream, StreamOptions((folder / "progress").path)
        ).awaitTermination()
        assert dict(job.report.read().collect()) == expected


def test_statuses_move_in_a_built_in_aggregate_that_touches_only_corrected_orders(
    spark, folder
):
    stored = spark.range(2_000).selectExpr(
        "'o' || id AS order_id", "'created' AS order_status"
    )
    job = live_reports.StatusReport(folder / "job", stored)
    inbox = StreamingInbox(folder, ORDERS)
    options = StreamOptions((folder / "progress").path, state_partitions=2)
    for files, touched, expected in [
        ({10: "approved", 30: "shipped"}, 2_001, "shipped"),
        ({20: "invoiced", 40: "canceled", 50: "delivered"}, 2, "delivered"),
        ({45: "canceled"}, 2, "delivered"),
    ]:
        for position, status in files.items():
            inbox.drop(position, order("o1", status), order("new", status))
        query = job.start(inbox.stream, options)
        query.awaitTermination()
        assert dict(job.report.read().collect()) == {"created": 1_999, expected: 2}
        [state] = query.lastProgress.stateOperators
        assert (state.operatorName, state.numRowsUpdated) == ("stateStoreSave", touched)


@pytest.mark.parametrize("reviews_first", [True, False])
def test_a_review_and_its_order_meet_whichever_comes_first(folder, reviews_first):
    matcher = matching.ReviewMatcher(folder / "job")
    options = StreamOptions((folder / "progress").path)
    reviews = StreamingInbox(folder, REVIEWS)
    orders = StreamingInbox(folder, ORDERS)
    arrivals = [
        (
            reviews,
            [make_review("x", "x"), make_review("r2", "never"), make_review("r2", "x")],
        ),
        (orders, [order("x"), order("x", "canceled")]),
    ]
    for inbox, records in arrivals if reviews_first else reversed(arrivals):
        assert matcher.matches.read().isEmpty()
        inbox.drop(1, *records)
        matcher.start(reviews.stream, orders.stream, options).awaitTermination()
    assert to_multiset(matcher.matches.read()) == to_multiset(
        [("x", "x", 5, "c1", "delivered", 8)]
    )
    assert to_multiset(matcher.waiting().select("review_id")) == to_multiset([["r2"]])


@pytest.fixture
def tables_read(monkeypatch):
    """The names of the tables that are read whole, in order."""
    read, names = ParquetTable.read, []

    def noting(table, without=None):
        names.append(table.root.name)
        return read(table, without)

    monkeypatch.setattr(ParquetTable, "read", noting)
    monkeypatch.setattr("orderloom.sources.parquet_table.MAX_BATCHES", 3)
    return names


def test_many_batches_of_matches_read_no_history(folder, tables_read):
    matcher = matching.ReviewMatcher(folder / "job")
    reviews = StreamingInbox(folder, REVIEWS)
    orders = StreamingInbox(folder, ORDERS)
    orders.drop(0, order("o1"))
    reviews.drop(0, make_review("early", "o2"), make_review("lost", "never"))
    options = StreamOptions((folder / "progress").path, "0 seconds", state_partitions=2)
    query = matcher.start(reviews.stream, orders.stream, options)
    try:
        for number in range(1, 8):
            query.processAllAvailable()
            reviews.drop(10 * number, make_review(f"r{number}", "o1"))
        orders.drop(1, order("o2"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert tables_read == ["parked"]
    assert len(matcher.matches.paths()) <= 3 and matcher.matches.read().count() == 8
    assert to_multiset(matcher.parked.read().select("review_id")) == to_multiset(
        [["lost"]]
    )


def test_a_load_reads_stored_keys_once_and_sees_later_orders(
    spark, store, folder, tables_read
):
    def add(table, record):
        store.table(table).append(
            select_valid_rows(make_raw_records(spark, table, record), table), record[0]
        )

    add(PAYMENTS, ("o3", "1", "card"))
    inbox = StreamingInbox(folder, PAYMENTS)
    options = StreamOptions((folder / "progress").path, "0 seconds", state_partitions=2)
    query = loads.start_load(store, PAYMENTS, inbox.stream, options)
    try:
        for number in range(5):
            add(ORDERS, order(f"o{number}"))
            inbox.drop(
                10 * number,
                (f"o{number}", "1", "slip"),
                (f"o{number + 1}", "2", "slip"),
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert tables_read == ["payments"]
    assert len(store.table(PAYMENTS).paths()) <= 3 and store.read(PAYMENTS).count() == 5
    reasons = store.quarantine(PAYMENTS).read().groupBy("reason").count()
    assert dict(reasons.collect()) == {"orphan": 5, "already_stored": 1}
