"""Tests for reading and writing CSV exports on disk. The malformed files are synthetic."""

import csv
import gzip
import io
import random
from collections import Counter

import pytest
from pyspark.sql.functions import isnotnull, when

from orderloom.operators.cleaning import nullify_missing_tokens, recover_times
from orderloom.session import settings
from orderloom.sources import csv_records
from orderloom.sources.csv_files import CSV_FAULT, renumber_records, read_csv, write_csv
from orderloom.sources.csv_records import UnreadableExport
from orderloom.tables import PAYMENTS, REVIEWS, ROW_POS
from tests import odd_data, plain_python
from tests.helpers import to_multiset, get_physical_plan, make_raw_records

HEADER = ",".join(PAYMENTS.columns)


@pytest.fixture(params=["whole", "by line"])
def chunking(request, monkeypatch):
    """Read files as one chunk, or simulate a large export with many chunks and no broadcast."""
    if request.param == "by line":
        monkeypatch.setattr(csv_records, "CHUNK_LINES", 1)
        monkeypatch.setattr(csv_records, "MAX_BROADCAST_BYTES", 0)
    return request.param


def collect_ordered_rows(df, table):
    return [tuple(row) for row in df.orderBy(ROW_POS).select(table.columns).collect()]


@pytest.mark.parametrize("line_breaks", [[], ["\n", "\r\n"]])
def test_round_trip_preserves_all_characters(spark, tmp_path, line_breaks, chunking):
    rng = random.Random(1)
    alphabet = [*'",\r\\ \t\0#\ufeff\uffffa😀', *line_breaks]

    def generate_text():
        return "".join(rng.choices(alphabet, k=rng.randrange(5)))

    records_df = make_raw_records(
        spark, REVIEWS, *([generate_text() for _ in REVIEWS.fields] for _ in range(500))
    )
    write_csv(records_df.select(*REVIEWS.columns, ROW_POS), str(tmp_path / "out"))
    expected_fault = when(isnotnull("review_score"), "bad_number")
    expected_df = nullify_missing_tokens(records_df, REVIEWS).withColumn(
        CSV_FAULT, expected_fault
    )
    actual_df = read_csv(spark, str(tmp_path / "out"), REVIEWS, numbered=True)
    assert to_multiset(nullify_missing_tokens(actual_df, REVIEWS)) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("table", [PAYMENTS, REVIEWS], ids=lambda table: table.name)
def test_files_with_mixed_formatting_are_read_in_filename_order(
    spark, tmp_path, table, chunking
):
    rng, expected = random.Random(2), []
    for name in ["a [1].csv", "b%20{x}.csv", "c+é.csv", "d.csv", "e.csv", "f.csv"]:
        records = [odd_data.record(rng, table) for _ in range(rng.choice([0, 40, 80]))]
        records = [[text and text[:99] for text in fields] for fields in records]
        text = odd_data.generate_csv_text(rng, table, records, damage=0)
        (tmp_path / name).write_bytes(text.encode())
        header, *lines = plain_python.parse_csv(text)
        record_dicts = [dict(zip(header, line)) for line in lines]
        expected += [
            tuple(line.get(column) or None for column in table.columns)
            for line in record_dicts
        ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        records = read_csv(spark, str(tmp_path), table)
        assert [
            tuple(text or None for text in row)
            for row in collect_ordered_rows(records, table)
        ] == expected
        num_splits = records.select(f"{ROW_POS}.split").distinct().count()
    assert num_splits > 1


def test_record_can_span_multiple_splits(spark, tmp_path):
    message = '"linha",\r\n\n' * 400
    escaped_message = message.replace('"', '""')
    lines = [
        ",".join(REVIEWS.columns),
        f'r1,o1,5,,"{escaped_message}",2018-01-01',
        "r2,o1,4,,ok,2018-01-02",
    ]
    (tmp_path / "long.csv").write_bytes("\r\n".join(lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        records_df = renumber_records(read_csv(spark, str(tmp_path), REVIEWS))
        messages_df = records_df.select(ROW_POS, "review_comment_message")
        assert to_multiset(messages_df) == to_multiset([(1, message), (2, "ok")])


@pytest.mark.parametrize("method", ["card", '"two\nlines"'])
def test_short_records_are_padded_and_long_records_are_flagged(
    spark, tmp_path, method, chunking
):
    lines = [
        HEADER,
        f"o1,1,{method}",
        "o2,1,card,1,5,",
        "o3,1,card,1,5,,x",
        "o4,1,card,3.5,5",
        "",
    ]
    (tmp_path / "payments.csv").write_bytes("\r\n".join(lines).encode())
    records_df = read_csv(spark, str(tmp_path), PAYMENTS)
    assert collect_ordered_rows(records_df, PAYMENTS)[0] == (
        "o1",
        "1",
        method.strip('"'),
        None,
        None,
    )
    expected_faults = [(None,), ("long_record",), ("long_record",), ("bad_number",)]
    assert to_multiset(records_df.select(CSV_FAULT)) == to_multiset(expected_faults)


def test_ragged_records_are_detected_across_read_buffers(spark, tmp_path):
    fault_by_line = {
        'o1,1,"a,\r\nb",1,5': None,
        'o2,1,"a,,,\nb"': None,
        'o3,1,"a\nb",1,5,': "long_record",
    }
    lines = random.Random(3).choices([*fault_by_line, ""], k=300_000)
    (tmp_path / "payments.csv").write_bytes("\r\n".join([HEADER, *lines]).encode())
    counts = (
        read_csv(spark, str(tmp_path), PAYMENTS).groupBy(CSV_FAULT).count().collect()
    )
    assert dict(counts) == Counter(fault_by_line[line] for line in lines if line)


@pytest.mark.parametrize(
    "content, fault",
    [
        (None, "absent"),
        (b"", "no_header"),
        (b"\xef\xbb\xbf\r\n\n", "no_header"),
        (f'{HEADER}\no1,1,"a\nb",1,5\no2,1,"cut'.encode(), "open_quote"),
        (f"{HEADER},extra\n".encode(), "bad_header"),
        (f"{HEADER},order_id\n".encode(), "bad_header"),
        (b"order_id,payment_value\n", "bad_header"),
        (f"exported today\n{HEADER}\n".encode(), "bad_header"),
        (f"{HEADER}\no1,1,cartão,1,5\n".encode("latin-1"), "bad_encoding"),
    ],
)
def test_missing_or_malformed_file_raises_error(spark, tmp_path, content, fault):
    if content is not None:
        (tmp_path / "payments.csv").write_bytes(content)
    with pytest.raises(UnreadableExport, match=f"^{fault}: .*payments.csv"):
        read_csv(spark, str(tmp_path / "payments.csv"), PAYMENTS)


def test_unescaped_quotes_and_whitespace_parse_independently_of_chunking(
    spark, tmp_path, chunking
):
    lines = [
        "",
        HEADER,
        'o1,1,tv 32" boa',
        'o2,1,"a',
        "",
        '""b"',
        " ",
        'o3,1,15" ruim',
        'o4,1,5"',
    ]
    (tmp_path / "payments.csv").write_text("\n".join(lines))
    records_df = read_csv(spark, str(tmp_path), PAYMENTS)
    assert [row[:3] for row in collect_ordered_rows(records_df, PAYMENTS)] == [
        ("o1", "1", 'tv 32" boa'),
        ("o2", "1", 'a\n\n"b'),
        (" ", None, None),
        ("o3", "1", '15" ruim'),
        ("o4", "1", '5"'),
    ]
    assert records_df.filter(isnotnull(CSV_FAULT)).isEmpty()
    assert records_df.select(f"{ROW_POS}.part").distinct().count() == (
        1 if chunking == "whole" else 5
    )
    assert "FileScan text" not in get_physical_plan(records_df)


def test_random_quoting_matches_stdlib_csv_reader(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "CHUNK_LINES", 3)
    rng = random.Random(4)
    fields = [
        "a",
        'b"',
        'c""d"',
        '"e,\n"',
        '"\n\n\n\n\n\n\n,"',
        '"""\r\n"",""\n"',
        '","',
        " ",
    ]
    text = "\n".join(
        [HEADER, *(",".join(rng.choices(fields, k=5)) for _ in range(400))]
    )
    (tmp_path / "payments.csv").write_bytes(text.encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        records_df = read_csv(spark, str(tmp_path), PAYMENTS)
    assert (
        collect_ordered_rows(records_df, PAYMENTS)
        == list(map(tuple, csv.reader(io.StringIO(text))))[1:]
    )
    assert records_df.select(f"{ROW_POS}.split").distinct().count() > 10


def test_quoted_field_can_span_multiple_chunks(spark, tmp_path, chunking):
    multiline_value = "o2,1,card,1,5\n" * 200
    (tmp_path / "payments.csv").write_text(f'{HEADER}\no1,1,"{multiline_value}",1,5')
    records_df = read_csv(spark, str(tmp_path), PAYMENTS)
    assert collect_ordered_rows(records_df, PAYMENTS) == [
        ("o1", "1", multiline_value, "1", "5")
    ]
    (tmp_path / "payments.csv").write_text(f'{HEADER}\no1,1,"{multiline_value}')
    with pytest.raises(UnreadableExport, match="open_quote"):
        read_csv(spark, str(tmp_path), PAYMENTS)


def test_empty_file_alongside_valid_file_raises_error(spark, tmp_path):
    (tmp_path / "part 1.csv").write_text(f"{HEADER}\no1,1,card,1,5\n")
    (tmp_path / "part 2.csv").touch()
    with pytest.raises(UnreadableExport, match="^no_header: .*2.csv"):
        read_csv(spark, str(tmp_path), PAYMENTS)


def test_custom_timestamp_format_is_accepted_alongside_iso(
    spark, tmp_path, unusual_session
):
    timestamps = [
        "02/01/2018 10:00",
        "15/10/2017 00:30",
        "03/01/2018",
        "2018-01-04",
        "31/02/2018",
    ]
    lines = [
        ",".join(REVIEWS.required_columns),
        *(f"r,o,5,{timestamp}" for timestamp in timestamps),
    ]
    (tmp_path / "reviews.csv").write_text("\n".join(lines))
    records_df = read_csv(spark, str(tmp_path), REVIEWS)
    records_df = recover_times(records_df, REVIEWS, ["dd/MM/yyyy[ HH:mm]"])
    converted = ["2018-01-02 10:00:00", "2017-10-15 00:30:00", "2018-01-03 00:00:00"]
    assert [
        row[5] for row in collect_ordered_rows(records_df, REVIEWS)
    ] == converted + timestamps[3:]


def test_reads_gzip_file_with_unescaped_quote(spark, tmp_path, chunking):
    text = f'{HEADER}\no1,1,5" slip,1,5\no2\n'
    (tmp_path / "payments.csv.gz").write_bytes(gzip.compress(text.encode()))
    records_df = read_csv(spark, str(tmp_path), PAYMENTS)
    assert collect_ordered_rows(records_df, PAYMENTS) == [
        ("o1", "1", '5" slip', "1", "5"),
        ("o2", *[None] * 4),
    ]
