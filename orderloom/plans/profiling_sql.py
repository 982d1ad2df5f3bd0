"""DuckDB SQL equivalents of the `profiling` plans."""

from orderloom.operators.cleaning_sql import (
    ALL_FIELDS,
    MISSING_TOKENS_SQL,
    extract_number_part,
    parse_field_sql,
    null_if_missing,
    extract_time_part,
    union,
    unreadable,
)
from orderloom.plans.profiling import DRIFT_COLUMNS
from orderloom.tables import AMOUNT, DATE, TIME, Field


def _read_type(field: Field) -> str:
    if field.data_type == AMOUNT:
        return "double"
    return "bigint" if field.is_number else "string"


def _is_rounded_sql(field: Field) -> str:
    dropped_digits = {
        TIME: extract_time_part(field.name, 3),
        DATE: f"{extract_time_part(field.name, 2)} || {extract_time_part(field.name, 3)}",
        AMOUNT: f"substr({extract_number_part(field.name, 2)}, 3)",
    }
    return f"trim({dropped_digits.get(field.data_type, 'NULL')}, '0:') != ''"


COLUMN_PROFILE = union(
    f"""SELECT '{table.name}' AS entity, '{field.name}' AS column_name,
               {table.fields.index(field) + 1} AS position, '{_read_type(field)}' AS read_type,
               count(*) AS row_count, count({null_if_missing(field.name)}) AS non_null_count
        FROM export_{table.name}""" for table, field in ALL_FIELDS
)

HEAD_SAMPLE = union(
    f"""SELECT '{table.name}' AS entity, row_pos, '{field.name}' AS column_name,
               {null_if_missing(field.name)} AS value
        FROM export_{table.name} ORDER BY row_pos LIMIT 5"""
    for table, field in ALL_FIELDS
)

CLEANING_AUDIT = union(
    f"""SELECT '{source}_{table.name}' AS table_name, '{field.name}' AS column_name,
               count(*) FILTER ({field.name} IS NULL) AS null_fields,
               count(*) FILTER ({field.name} IN {MISSING_TOKENS_SQL}) AS token_fields,
               count(*) FILTER ({unreadable(field)}) AS bad_fields,
               count({parse_field_sql(field)}) FILTER ({_is_rounded_sql(field)}) AS rounded_fields,
               count(*) - null_fields - token_fields - bad_fields - rounded_fields AS intact_fields
        FROM {source}_{table.name}"""
    for source in ("export", "resent")
    for table, field in ALL_FIELDS
)

_DRIFT_VALUES = union(
    f"""SELECT '{field.name}' AS column_name, {field.name}::VARCHAR AS value, true AS is_stored
        FROM stored_{table.name}
        UNION ALL
        SELECT '{field.name}',
               coalesce({parse_field_sql(field)}, {0 if field.is_number else "NULL"})::VARCHAR, false
        FROM export_{table.name} WHERE NOT {unreadable(field)}"""
    for table, column_names in DRIFT_COLUMNS.items()
    for field in map(table.field, column_names)
)

EXPORT_DRIFT = f"""
SELECT *, stored_rows / nullif(sum(stored_rows) OVER by_column, 0) AS stored_share,
       export_rows / nullif(sum(export_rows) OVER by_column, 0) AS export_share
FROM (SELECT column_name, value, count(*) FILTER (is_stored) AS stored_rows,
             count(*) FILTER (NOT is_stored) AS export_rows
      FROM ({_DRIFT_VALUES}) WHERE value IS NOT NULL GROUP BY ALL)
WINDOW by_column AS (PARTITION BY column_name)"""

EXPORT_LATENESS = f"""
WITH dated AS (
    SELECT row_pos, {parse_field_sql(Field("order_purchase_timestamp", DATE))} AS purchased
    FROM export_orders
    QUALIFY row_number() OVER (PARTITION BY {null_if_missing("order_id")} ORDER BY row_pos) = 1)
SELECT days_behind, count(*) AS records, min(row_pos) AS first_row_pos
FROM (SELECT row_pos, (max(purchased) OVER (ORDER BY row_pos) - purchased)::INT AS days_behind
      FROM dated WHERE purchased IS NOT NULL)
GROUP BY days_behind"""
