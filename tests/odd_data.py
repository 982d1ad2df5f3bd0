"""Generators for small edge-case datasets. All IDs, text and invalid values are synthetic.

IDs are drawn from small pools to produce duplicate keys and ties. The data is skewed: one order and
one customer account for a third of the rows. The stored tables satisfy their primary key and
NOT NULL constraints, but do contain orphan rows.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from orderloom.functions.fields import MISSING_TOKENS
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, TABLES

ARROW_TYPES = {
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "date": pa.date32(),
    "int": pa.int32(),
    "tinyint": pa.int8(),
    "decimal(10,2)": pa.decimal128(10, 2),
}
INBOX_COLUMN_TYPES = dict(
    file_id=pa.int64(), delivery_id=pa.int64(), entity=pa.string(), content=pa.string()
)

MISSING_VALUES = [None, None, *MISSING_TOKENS]
STATUSES = [
    "delivered",
    "delivered",
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "Delivered",
    "délivered",
    "de\u0301livered",
    "delivered ",
    "delivered\u00a0",
    'a,"b"\nc',
    "😀" * 20,
    "\uff5e",
]
PAYMENT_METHODS = [
    "card",
    "card",
    "slip",
    "voucher",
    "CARD",
    "cárd",
    " card",
    "card+slip",
    "😀",
    "\uff5e",
]
TEXTS = [
    'Chegou cedo, "perfeito"\r\nrecomendo',
    "pasta c:\\",
    " bom ",
    "Null",
    " ",
    '"',
    '""',
    ",",
    "ÓTIMO ótimo o\u0301timo 👍🏽",
    "linha\n\nvazia\n",
    "\ufeffmarca",
    "não-gostei d'água 123abcd",
    "#comentário",
    "tab\tnul\x00fim\r",
    '\\"\\n',
]
VALID_TIMESTAMPS = [
    "2018-01-31 23:59:59.5",
    "2018-02-01T00:00:00.4999999",
    "2017-10-15 00:30:00",
    "2018-03-04",
    " 2018-03-04 05:06:07Z ",
    "2018-12-31T23:00:00-03:00",
    "2016-02-29 00:00:00.000",
    "2018-03-04 00:00:00+02:00",
    "2018-03-04 00:00:00.0000001",
    "2018-05-01 12:00:00",
]
INVALID_TIMESTAMPS = [
    "2018-02-30",
    "2018-01-01 24:00:00",
    "2018-01-01 10:00",
    "2018-1-1",
    "01/02/2018",
    "2018",
    " ",
    "2018-01-01 10:00:60",
    "2018-01-01Z",
    "2018-01-01\n",
    "0000-01-01",
    "2018-01-01 10:00:00.",
]
VALID_INTEGERS = [
    "0",
    "1",
    "2",
    "2.0",
    "02",
    "+3",
    " 4 ",
    "-1",
    "5.000",
    "9",
    "127",
    "-128",
]
VALID_AMOUNTS = [
    "1.005",
    "-1.005",
    "0.004",
    "10",
    "12.5",
    "12.500",
    " 7.1 ",
    "99999999.994",
    "+0.1",
]
LARGE_NUMBERS = ["128", "2147483647", "2147483648", "-2147483649", "999999999999999999"]
INVALID_NUMBERS = [
    "abc",
    "1,5",
    "1e3",
    ".5",
    "5.",
    "--1",
    " ",
    "1 2",
    "١",
    "1" * 19,
    "1\t",
    "Infinity",
]


def tables(seed: int, loadable: bool) -> dict[str, list[tuple]]:
    """Generate all ten tables. Unless `loadable`, exported payments and reviews also have invalid rows."""
    rng = random.Random(seed)
    orders = [_generate_stored_order(rng, f"s{n}") for n in range(40)]
    payments = {
        row[:2]: row for row in (_generate_stored_payment(rng) for _ in range(160))
    }
    rows_by_table = {
        "stored_orders": orders,
        "stored_payments": list(payments.values()),
        "stored_reviews": [_generate_stored_review(rng, f"v{n}") for n in range(90)],
        "inbox_files": inbox(seed, deliveries=24),
    }
    for table in TABLES:
        is_faulty = not loadable and table is not ORDERS
        exported = [record(rng, table, is_faulty) for _ in range(120)]
        rows_by_table[f"export_{table.name}"] = _add_row_positions(rng, exported)
        resent = [
            _generate_incoming_record(rng, table, rows_by_table[f"stored_{table.name}"])
            for _ in range(150)
        ]
        rows_by_table[f"resent_{table.name}"] = _add_row_positions(rng, resent)
    return rows_by_table


def write(data_dir, **rows_by_table) -> str:
    """Write each table to `data_dir` as Parquet. Omitted tables are written empty."""
    schemas = {"inbox_files": INBOX_COLUMN_TYPES}
    for table in TABLES:
        raw_schema = {
            "row_pos": pa.int64(),
            **dict.fromkeys(table.columns, pa.string()),
        }
        schemas[f"export_{table.name}"] = schemas[f"resent_{table.name}"] = raw_schema
        schemas[f"stored_{table.name}"] = {
            f.name: ARROW_TYPES[f.data_type] for f in table.fields
        }
    for name, schema in schemas.items():
        rows = [
            dict(zip(schema, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(schema)), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def record(rng, table, is_faulty=False, ids="e", pool=50) -> list:
    """Generate the raw fields of a record with a new key. If `is_faulty`, it may violate any constraint."""
    order_id = f"{ids}{0 if rng.random() < 0.33 else rng.randrange(pool)}"
    parent_id = _choose_weighted(
        rng, [order_id], [None, "NA", "nowhere", "E1", " e2 ", "n0", "n1", "n2", "n3"]
    )
    optional_timestamps = [*VALID_TIMESTAMPS, *INVALID_TIMESTAMPS, None, "NaN"]
    integer = _choose_weighted(rng, VALID_INTEGERS, MISSING_VALUES)
    fields = {
        ORDERS: [
            order_id,
            rng.choice(["c0", "c1", " ", "Ç"]),
            rng.choice(STATUSES),
            rng.choice(VALID_TIMESTAMPS),
            *rng.choices(optional_timestamps, k=3),
            rng.choice(VALID_TIMESTAMPS),
        ],
        PAYMENTS: [
            parent_id,
            integer,
            rng.choice(PAYMENT_METHODS),
            _choose_weighted(rng, VALID_INTEGERS, MISSING_VALUES),
            _choose_weighted(rng, VALID_AMOUNTS, MISSING_VALUES),
        ],
        REVIEWS: [
            f"{ids}r{rng.randrange(pool)}",
            parent_id,
            integer,
            _choose_weighted(rng, TEXTS, MISSING_VALUES),
            _choose_weighted(rng, [*TEXTS, "ã" * 32767 + "a"], MISSING_VALUES),
            rng.choice(VALID_TIMESTAMPS),
            rng.choice(optional_timestamps),
        ],
    }[table]
    if is_faulty and rng.random() < 0.4:
        field_index = rng.randrange(len(fields))
        fields[field_index] = rng.choice(_get_invalid_values(table.fields[field_index]))
    return fields


def inbox(seed: int, deliveries: int) -> list[tuple]:
    """Generate inbox files, some malformed, with occasional key collisions between deliveries."""
    rng = random.Random(seed)

    def generate_delivery_record(table, delivery_id):
        is_faulty = rng.random() < 0.1
        id_offset = rng.choice([0] * 12 + [10, 10, -10])
        return record(rng, table, is_faulty, ids=f"d{delivery_id - id_offset}-", pool=4)

    files = [(0, 5, "notes", "not,a\ntable")]
    for delivery_id in range(10, 10 * deliveries + 1, 10):
        for table in TABLES:
            if rng.random() < 0.95:
                count = rng.choice([0, 3, 4, 5, 6, 6, 6, 6])
                records = [
                    generate_delivery_record(table, delivery_id) for _ in range(count)
                ]
                files.append(
                    (
                        len(files),
                        delivery_id,
                        table.name,
                        generate_csv_text(rng, table, records),
                    )
                )
    rng.shuffle(files)
    return files


def generate_csv_text(rng, table, records, damage=0.15) -> str:
    """Serialize records as CSV with random valid formatting, then corrupt it with probability `damage`."""
    columns = [f.name for f in table.fields if f.required or rng.random() < 0.8]
    rng.shuffle(columns)
    lines = [columns] + [
        [fields[table.columns.index(name)] for name in columns] for fields in records
    ]
    corruption_type = rng.randrange(7) if rng.random() < damage else None
    if corruption_type in (0, 1, 2):
        columns_without_id = [name for name in columns if name != "order_id"]
        lines[0] = [[*columns, "extra"], [*columns, columns[0]], columns_without_id][
            corruption_type
        ]
    elif corruption_type in (3, 4):
        lines[-1] = [*lines[-1], None] if corruption_type == 3 else lines[-1][:-1]

    def format_field(field):
        field = (
            (field or "")
            .replace("\r\n", "\0\0")
            .replace("\r", "")
            .replace("\0\0", "\r\n")
        )
        needs_quotes = any(c in field for c in ',"\n') or rng.random() < 0.2
        return '"' + field.replace('"', '""') + '"' if needs_quotes else field

    line_endings = ["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"]
    text = "".join(
        ",".join(map(format_field, line)) + rng.choice(line_endings) for line in lines
    )
    prefix = rng.choice(["", "", "\ufeff", "\n", "\ufeff\r\n"])
    text = prefix + rng.choice([text, text.rstrip("\r\n")])
    return {5: text + '\n"cut ""off', 6: rng.choice(["", "\ufeff", "\r\n\n"])}.get(
        corruption_type, text
    )


def _choose_weighted(rng, common_values, rare_values):
    return rng.choice(common_values if rng.random() < 0.8 else rare_values)


def _get_invalid_values(field) -> list:
    if field.is_number:
        return [*INVALID_NUMBERS, *LARGE_NUMBERS * 2, "3.5", "99999999.995"]
    if field.max_chars:
        return [None, "NULL", "é" * field.max_chars, "😀" * field.max_chars + " "]
    return ["ã" * 32768] if field.max_bytes else [None, *INVALID_TIMESTAMPS]


def _add_row_positions(rng, records) -> list[tuple]:
    positions = rng.sample([*range(-50, 5000), 2**62, -(2**62)], len(records))
    return [(position, *fields) for position, fields in zip(positions, records)]


def _generate_incoming_record(rng, table, stored_rows) -> list:
    """Generate a new record, a copy of a stored row, an update to one, or a record with a misspelled ID."""
    fields = record(rng, table, is_faulty=True, ids=rng.choice("ns"), pool=12)
    stored_fields = [
        None if value is None else str(value) for value in rng.choice(stored_rows)
    ]
    num_key_columns = len(table.key)
    misspelled_id = rng.choice(
        [
            stored_fields[0].upper(),
            stored_fields[0] + "\u0301",
            stored_fields[0].replace("s", "ś"),
        ]
    )
    updated_fields = stored_fields[:num_key_columns] + fields[num_key_columns:]
    return rng.choice(
        [
            fields,
            fields,
            fields,
            stored_fields,
            updated_fields,
            [misspelled_id, *fields[1:]],
        ]
    )


def _generate_stored_order_id(rng) -> str:
    return "s0" if rng.random() < 0.4 else f"s{rng.randrange(44)}"


def _generate_stored_order(rng, order_id) -> tuple:
    days = rng.choice([0, 0, 1, 17, 47, 170, 200])
    hours = rng.choice([0, 0, 23])
    purchased_at = datetime(2017, 10, 15, 0, 30) + timedelta(days=days, hours=hours)

    def generate_event_time():
        return purchased_at + timedelta(
            hours=rng.choice([-30, 0, 1, 24, 100, 200, 400])
        )

    event_times = (
        generate_event_time() if rng.random() < 0.8 else None for _ in range(3)
    )
    customer_id = rng.choice(["c0", "c0", "c0", "C0", "", "c1", "c2", "c3", "c4"])
    return (
        order_id,
        customer_id,
        rng.choice([*STATUSES, "NA", ""]),
        purchased_at,
        *event_times,
        generate_event_time(),
    )


def _generate_stored_payment(rng) -> tuple:
    boundary_values = [-(2**31), -1, 0, 4095, 4096, 4097, 8192, 20000, 2**31 - 1]
    sequence = _choose_weighted(rng, range(1, rng.choice([4, 40])), boundary_values)
    installments = rng.choice([-1, 0, 1, 1, 3, 7, 120, 121, 2**31 - 1])
    value = rng.choice(
        ["0.00", "0.01", "10.00", "10.00", "-100.01", "99999999.99", "33.34"]
    )
    return (
        _generate_stored_order_id(rng),
        sequence,
        rng.choice([*PAYMENT_METHODS, ""]),
        installments,
        Decimal(value),
    )


def _generate_stored_review(rng, review_id) -> tuple:
    creation_date = date(2017, 10, 14) + timedelta(
        days=rng.choice([0, 1, 1, 2, 29, 30, 31, 171, 250])
    )
    answered_at = rng.choice(
        [None, datetime(2018, 1, 1), datetime(2017, 10, 15, 0, 30)]
    )
    score = rng.choice([0, 1, 2, 3, 4, 5, 5, 9, 10, -1, 127, -128])
    title, message = rng.choices([*TEXTS, None, None, "", "NULL"], k=2)
    return (
        review_id,
        _generate_stored_order_id(rng),
        score,
        title,
        message,
        creation_date,
        answered_at,
    )
