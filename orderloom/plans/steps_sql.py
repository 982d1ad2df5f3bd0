"""DuckDB reference queries for the jobs in `steps`."""

from orderloom.operators.cleaning_sql import (
    ALL_FIELDS,
    KNOWN_ORDERS,
    MISSING_TOKENS_SQL,
    clean_table_sql,
    is_first,
    key,
    over_limit,
    parse_field_sql,
    null_if_missing,
    stored_columns_sql,
    union,
    unreadable,
)
from orderloom.plans.rehearsals_sql import AFTER_FIRST_LOAD
from orderloom.tables import (
    CHILD_TABLES,
    ORDERS,
    PAYMENTS,
    REVIEWS,
    TABLES,
    Field,
    Table,
)


def _deduplicate_sql(table: Table) -> str:
    return f"""
        SELECT * EXCLUDE (fault), count(*) OVER (PARTITION BY {key(table)}) AS copies
        FROM {clean_table_sql("export", table)} QUALIFY {is_first(table)}"""


def _get_constraint_checks(table: Table) -> list[tuple[str, str, str]]:
    """Return a (rule, column, violation count SQL) tuple for each of the table's constraints."""
    fields = table.fields
    key_name = ",".join(table.key)
    is_orphan = "order_id NOT IN (SELECT order_id FROM stored_orders)"
    return [
        *(
            ("not_null", f.name, f"count(*) - count({f.name})")
            for f in fields
            if f.required
        ),
        *(
            ("limit", f.name, f"count(*) FILTER ({over_limit(f)})")
            for f in fields
            if f.has_limit
        ),
        ("repeated_key", key_name, f"count(*) - count(DISTINCT row({key(table)}))"),
        ("stored_key", key_name, "0 * count(*)"),
        *(
            [("foreign_key", "order_id", f"count(*) FILTER ({is_orphan})")]
            if table.parent
            else []
        ),
    ]


def _fill_default_sql(field: Field) -> str:
    zero_if_missing = (
        f"IF({null_if_missing(field.name)} IS NULL, 0, {parse_field_sql(field)})"
    )
    return f"{zero_if_missing if field.is_number else parse_field_sql(field)} AS {field.name}"


_PAYMENT_VALUE_FIELD = PAYMENTS.field("payment_value")
_FILLED_PAYMENTS = f"""(
    SELECT row_pos, {", ".join(map(_fill_default_sql, PAYMENTS.fields))},
           {" OR ".join(map(unreadable, PAYMENTS.fields))} AS bad_number
    FROM export_payments)"""

CSV_SCAN_TYPED = f"""
SELECT row_pos, {", ".join(f"{parse_field_sql(field)} AS {field.name}" for field in PAYMENTS.fields[:-1])},
       IF({parse_field_sql(_PAYMENT_VALUE_FIELD)} IS NULL, NULL, TRY_CAST(payment_value AS DOUBLE)) AS payment_value,
       IF({" OR ".join(map(unreadable, PAYMENTS.fields))}, 'bad_number', NULL) AS csv_fault
FROM export_payments"""

CSV_NULL_TOKENS = union(
    f"""SELECT '{table.name}' AS entity, '{field.name}' AS column_name, {field.name} AS token,
               count(*) AS fields
        FROM export_{table.name} WHERE {field.name} IN {MISSING_TOKENS_SQL} GROUP BY token"""
    for table, field in ALL_FIELDS
)

NORMALIZE_NULLS = f"""
SELECT row_pos, {", ".join(f"{null_if_missing(name)} AS {name}" for name in REVIEWS.columns)}
FROM export_reviews"""

PARSE_TIMESTAMPS = f"""
SELECT * EXCLUDE (order_id, customer_id, order_status, fault) FROM {clean_table_sql("export", ORDERS)}"""

PARSE_DATE = (
    f"SELECT row_pos, review_creation_date FROM {clean_table_sql('export', REVIEWS)}"
)

FILL_DEFAULTS = f"""
SELECT row_pos, payment_sequential, payment_installments, payment_value, bad_number
FROM {_FILLED_PAYMENTS}"""

CAST_TO_SCHEMA = f"""
SELECT {stored_columns_sql(PAYMENTS)}, row_pos FROM {clean_table_sql("export", PAYMENTS)} WHERE fault IS NULL"""

FILTER_NULL_KEYS = f"SELECT * FROM ({NORMALIZE_NULLS}) WHERE review_id IS NULL"

NULL_KEY_DUPLICATES = f"""
SELECT count(*) AS null_id_rows, greatest(count(*), 1) - 1 AS null_id_duplicates
FROM ({FILTER_NULL_KEYS})"""

DEDUP_KEEP_FIRST = _deduplicate_sql(ORDERS)

DEDUP_COMPOSITE_KEY = f"""
SELECT *, count(*) OVER (PARTITION BY {key(PAYMENTS)}) AS copies
FROM {_FILLED_PAYMENTS} WHERE NOT bad_number QUALIFY {is_first(PAYMENTS)}
UNION ALL SELECT *, 1 FROM {_FILLED_PAYMENTS} WHERE bad_number"""

TABLE_KEY_SCAN = "SELECT order_id FROM stored_orders"

DISTINCT_KEYS = f"SELECT * FROM {KNOWN_ORDERS}"

FK_SEMI_JOIN = union(
    f"""SELECT order_id, '{table.name}' AS entity, row_pos
        FROM {clean_table_sql("export", table)} SEMI JOIN {KNOWN_ORDERS} USING (order_id)"""
    for table in CHILD_TABLES
)

FK_ANTI_JOIN = f"""
SELECT order_id, row_pos, review_id
FROM {clean_table_sql("export", REVIEWS)} ANTI JOIN {KNOWN_ORDERS} USING (order_id)"""

STAGE_ROW_COUNTS = union(
    f"""SELECT '{table.name}' AS entity, (SELECT count(*) FROM export_{table.name}) AS rows_read,
               count(*) AS rows_distinct,
               count(*) FILTER (order_id IN {KNOWN_ORDERS}) AS rows_with_order
        FROM ({_deduplicate_sql(table)})"""
    for table in CHILD_TABLES
)

CREATE_TABLES = union(
    f"""SELECT '{table.name}' AS entity, '{rule}' AS rule, '{column}' AS column_name,
               {count_sql} AS violations
        FROM stored_{table.name}"""
    for table in TABLES
    for rule, column, count_sql in _get_constraint_checks(table)
)

SINK_APPEND = SINK_JDBC_BATCHED = f"{AFTER_FIRST_LOAD} SELECT * FROM after_orders"

SINK_SKIP_EMPTY = union(
    f"""SELECT '{table.name}' AS entity, IF(is_bad, 'unreadable', 'empty') AS outcome,
               IF(is_bad, NULL, n) AS rows_read, IF(is_bad, NULL, n_keys) AS orphans_removed,
               false AS table_created
        FROM (SELECT count(*) FILTER (fault = 'bad_number') > 0 AS is_bad, count(*) AS n,
                     count(DISTINCT row({key(table)})) AS n_keys
              FROM {clean_table_sql("export", table)})""" for table in CHILD_TABLES
)

POST_LOAD_COUNTS = union(
    f"SELECT '{table.name}' AS entity, count(*) AS rows_stored FROM stored_{table.name}"
    for table in TABLES
)
