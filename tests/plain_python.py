"""Simple, unoptimized pure-Python reference implementations of logic that SQL cannot express."""

import re
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from orderloom.functions.fields import MISSING_TOKENS
from orderloom.tables import AMOUNT, DATE, NUMERIC_RANGES, ORDERS, TABLES, TEXT

INVALID_NUMBER = object()
TABLES_BY_NAME = {table.name: table for table in TABLES}


def read_field(field, text):
    """Parse a raw field value.

    Return None for a missing value or an invalid timestamp, and INVALID_NUMBER for an invalid number.
    """
    if text is None or text in MISSING_TOKENS:
        return None
    if field.data_type == TEXT:
        return text
    text = text.strip(" ")
    if field.is_number:
        if not re.fullmatch(r"[+-]?[0-9]{1,18}(\.[0-9]+)?", text):
            return INVALID_NUMBER
        number = Decimal(text)
        if field.data_type == AMOUNT:
            return number
        return int(number) if number == int(number) else INVALID_NUMBER
    digit_mask = re.sub("[0-9]", "9", text)
    if not re.fullmatch(r"9999-99-99([ T]99:99:99(\.9+)?(Z|[+-]99:99)?)?", digit_mask):
        return None
    try:
        timestamp = datetime(*map(int, re.findall("[0-9]+", text[:19])))
    except ValueError:
        return None
    rounds_up = text[19:20] == "." and text[20] >= "5"
    return (
        timestamp.date()
        if field.data_type == DATE
        else timestamp + timedelta(seconds=rounds_up)
    )


def parse_csv(text):
    """Parse CSV text into records, character by character. Return None if a quote is unclosed."""
    text = text.removeprefix("\ufeff") + "\n"
    records = []
    fields = []
    field = ""
    pos = 0
    line_start = 0
    while pos < len(text):
        if text[pos] == '"' and not field:
            pos += 1
            while text[pos : pos + 2] == '""' or text[pos : pos + 1] not in ('"', ""):
                field += text[pos]
                pos += 2 if text[pos] == '"' else 1
            if pos == len(text):
                return None
        elif text[pos] in ",\n":
            fields, field = [*fields, field], ""
            if text[pos] == "\n":
                records += [fields] if text[line_start:pos] not in ("", "\r") else []
                fields, line_start = [], pos + 1
        elif text[pos : pos + 2] != "\r\n":
            field += text[pos]
        pos += 1
    return records


def parse_file(table, text):
    """Validate and parse a CSV file, returning (verdict, counts, rows).

    `counts` holds the number of header fields, records and short records. `rows` is None if the
    file is unreadable.
    """
    lines = parse_csv(text)
    if not lines:
        return "open_quote" if lines is None else "no_header", (None, None, None), None
    header, *records = lines
    counts = (
        len(header),
        len(records),
        sum(len(record) < len(header) for record in records),
    )
    record_dicts = [dict(zip(header, record)) for record in records]
    rows = [
        tuple(read_field(f, record.get(f.name)) for f in table.fields)
        for record in record_dicts
    ]
    column_names = set(header)
    if len(column_names) < len(header) or not set(
        table.required_columns
    ) <= column_names <= set(table.columns):
        return "bad_header", counts, None
    if any(len(record) > len(header) for record in records):
        return "long_record", counts, None
    if any(INVALID_NUMBER in row for row in rows):
        return "bad_number", counts, None
    return "ok" if rows else "header_only", counts, rows


def load_deliveries_in_order(files, rows_by_table):
    """Load deliveries sequentially, updating `rows_by_table` in place, and return the outcomes."""
    file_contents = {
        (delivery_id, entity): text
        for _, delivery_id, entity, text in files
        if entity in TABLES_BY_NAME
    }
    outcomes = []
    for delivery_id in sorted({delivery_id for delivery_id, _ in file_contents}):
        outcome = "loaded"
        for table in TABLES:
            if outcome in ("loaded", "empty"):
                outcome, rows = _load_file(
                    table,
                    file_contents.get((delivery_id, table.name), ""),
                    rows_by_table,
                )
            else:
                outcome, rows = "not_run", []
            rows_by_table[table] += rows
            outcomes.append((delivery_id, table.name, outcome, len(rows)))
    return outcomes


def _load_file(table, text, rows_by_table):
    def get_key(row):
        return tuple(row[table.columns.index(name)] for name in table.key)

    _, _, rows = parse_file(table, text)
    if rows is None:
        return "unreadable", []
    first_row_by_key = {}
    for row in rows:
        row = tuple(map(_clean_value, table.fields, row))
        first_row_by_key.setdefault(get_key(row), row)
    order_ids = {row[0] for row in rows_by_table[ORDERS]}
    order_id_index = table.columns.index("order_id")
    batch = [
        row
        for row in first_row_by_key.values()
        if table is ORDERS or row[order_id_index] in order_ids
    ]
    if not batch:
        return "empty", []
    existing_keys = set(map(get_key, rows_by_table[table]))
    if any(
        get_key(row) in existing_keys
        or not all(map(_is_within_limits, table.fields, row))
        for row in batch
    ):
        return "refused", []
    return "loaded", batch


def _clean_value(field, value):
    if field.data_type == AMOUNT:
        return Decimal(value or 0).quantize(Decimal("0.01"), ROUND_HALF_UP)
    return (value or 0) if field.is_number else value


def _is_within_limits(field, value):
    if value is None:
        return not field.required
    if field.is_number:
        min_value, max_value = map(Decimal, NUMERIC_RANGES[field.data_type])
        return min_value <= value <= max_value
    if field.max_bytes:
        return len(value.encode()) <= field.max_bytes
    return not field.max_chars or len(value) <= field.max_chars
