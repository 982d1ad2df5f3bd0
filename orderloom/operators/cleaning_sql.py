"""The cleaning rules as DuckDB SQL fragments, used to build the jobs' cross-check queries."""

from orderloom.functions.fields import MISSING_TOKENS
from orderloom.tables import (
    AMOUNT,
    DATE,
    NUMERIC_RANGES,
    TABLES,
    TEXT,
    TIME,
    Field,
    Table,
)

MISSING_TOKENS_SQL = "(" + ", ".join(f"'{token}'" for token in MISSING_TOKENS) + ")"
TIME_PARTS_PATTERN = (
    r"'^ *([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[ T]([0-9]{2}:[0-5][0-9]:[0-5][0-9])(?:\.([0-9]+))?(?:Z|[+-][0-9]{2}:[0-9]{2})?)? *$'"
)
NUMBER_PARTS_PATTERN = r"'^ *([+-]?[0-9]{1,18})(?:\.([0-9]+))? *$'"


def null_if_missing(column: str) -> str:
    """Return SQL that replaces missing-value tokens with null."""
    return f"CASE WHEN {column} NOT IN {MISSING_TOKENS_SQL} THEN {column} END"


def extract_time_part(column: str, group: int) -> str:
    """Return SQL for a timestamp's date (1), time of day (2) or fraction (3); empty if absent."""
    return f"regexp_extract({column}, {TIME_PARTS_PATTERN}, {group})"


def extract_number_part(column: str, group: int) -> str:
    """Return SQL for a number's integer (1) or fractional (2) part; empty if absent."""
    return f"regexp_extract({column}, {NUMBER_PARTS_PATTERN}, {group})"


def parse_field_sql(field: Field) -> str:
    """Return SQL that parses a field to its type, or to null if it is missing or unparseable."""
    column = field.name
    if field.data_type == TEXT:
        return null_if_missing(column)
    if field.data_type in (TIME, DATE):
        date_part, time_part, fraction = (
            extract_time_part(column, group) for group in (1, 2, 3)
        )
        timestamp = f"TRY_CAST(trim({date_part} || ' ' || {time_part}) AS TIMESTAMP)"
        timestamp = f"CASE WHEN {date_part} >= '0001' AND {time_part} < '24' THEN {timestamp} END"
        if field.data_type == DATE:
            return f"CAST({timestamp} AS DATE)"
        return f"({timestamp} + to_seconds(({fraction} >= '5')::INT))"
    integer_part = extract_number_part(column, 1)
    fraction = extract_number_part(column, 2)
    if field.data_type == AMOUNT:
        truncated_amount = (
            f"nullif({integer_part}, '') || '.' || left({fraction} || '000', 3)"
        )
        return f"CAST(round(TRY_CAST({truncated_amount} AS DECIMAL(22,3)), 2) AS DECIMAL(21,2))"
    return f"CASE WHEN trim({fraction}, '0') = '' THEN TRY_CAST({integer_part} AS BIGINT) END"


def unreadable(field: Field) -> str:
    """Return a SQL predicate for a field that is present but cannot be parsed."""
    return f"({null_if_missing(field.name)} IS NOT NULL AND {parse_field_sql(field)} IS NULL)"


def over_limit(field: Field) -> str:
    """Return a SQL predicate for a cleaned value that exceeds its column's length or range."""
    if field.is_number:
        return "{} NOT BETWEEN {} AND {}".format(
            field.name, *NUMERIC_RANGES[field.data_type]
        )
    if field.max_bytes:
        return f"strlen({field.name}) > {field.max_bytes}"
    return f"length({field.name}) > {field.max_chars}"


def clean_table_sql(source: str, table: Table) -> str:
    """Return a subquery that cleans `<source>_<table>` and adds `fault`, null for valid rows."""
    select_list = ", ".join(
        (
            f"coalesce({parse_field_sql(field)}, 0) AS {field.name}"
            if field.is_number
            else f"{parse_field_sql(field)} AS {field.name}"
        )
        for field in table.fields
    )
    has_bad_number = " OR ".join(
        ["false", *(unreadable(field) for field in table.fields if field.is_number)]
    )
    has_null_required = " OR ".join(
        f"{name} IS NULL" for name in table.required_columns
    )
    is_over_limit = " OR ".join(
        over_limit(field) for field in table.fields if field.has_limit
    )
    return f"""(
        SELECT * EXCLUDE (bad),
               CASE WHEN bad THEN 'bad_number' WHEN {has_null_required} THEN 'null_required'
                    WHEN {is_over_limit} THEN 'over_limit' END AS fault
        FROM (SELECT row_pos, {select_list}, {has_bad_number} AS bad FROM {source}_{table.name}))"""


def is_first(table: Table, order_by: str = "row_pos") -> str:
    """Return a QUALIFY predicate that keeps the first row per primary key."""
    return f"row_number() OVER (PARTITION BY {key(table)} ORDER BY {order_by}) = 1"


def stored_columns_sql(table: Table) -> str:
    """Return a select list that casts the table's columns to their stored types."""
    types = {field.name: field.data_type.replace("_ntz", "") for field in table.fields}
    return ", ".join(
        f"CAST({name} AS {data_type}) AS {name}" for name, data_type in types.items()
    )


def key(table: Table) -> str:
    """Return the table's primary key columns as a comma-separated list."""
    return ", ".join(table.key)


def union(queries) -> str:
    """Combine queries with UNION ALL."""
    return "\nUNION ALL\n".join(f"({query})" for query in queries)


ALL_FIELDS = [(table, field) for table in TABLES for field in table.fields]
KNOWN_ORDERS = f"""(
    SELECT order_id FROM stored_orders
    UNION SELECT order_id FROM export_orders WHERE order_id NOT IN {MISSING_TOKENS_SQL})"""
