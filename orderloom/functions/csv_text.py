"""Parse CSV text stored in a column into records and fields.

Dialect: comma-delimited, with LF or CRLF line endings. A leading byte order mark and empty lines
are skipped. A field that starts with a quote may contain commas, line breaks and doubled quotes.
Backslashes, and quotes in any other position, are treated as literal characters.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    expr,
    lit,
    regexp_extract,
    regexp_extract_all,
)

# All quantifiers are possessive to keep matching linear and stack depth constant on long inputs.
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'
_FIELD = rf'(?:{_QUOTED_FIELD_PREFIX}"?)?+[^,\r\n]*+'
_UNQUOTED_RECORD = r'[^"\r\n]++(?!")'
_RECORD = rf"(?!\A\x{{FEFF}})(?:{_UNQUOTED_RECORD}|(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+)"
_STRAY_QUOTE = r'(?<=[^,\r\n])"'
_UNCLOSED_QUOTE = rf'\A(?:[^"]++|{_STRAY_QUOTE}|{_QUOTED_FIELD_PREFIX}")*+"'


def split_records(text_col: str) -> Column:
    """Split CSV text into records, including the header, without line endings."""
    return regexp_extract_all(text_col, lit(_RECORD), 0)


def first_record(text: Column) -> Column:
    """Return the first record as split by `split_records`, or an empty string if there is none."""
    return regexp_extract(text, _RECORD, 0)


def ends_in_quoted_field(text: Column) -> Column:
    """Return true if text that starts at a record boundary ends inside a quoted field."""
    return coalesce(text.rlike(_UNCLOSED_QUOTE), lit(False))


def parse_header(records_col: str) -> Column:
    """Parse the column names from the first record, or return null if there are no records."""
    return expr(
        f"transform({_fields(f'get({records_col}, 0)')}, name -> {_unquote_sql('name')})"
    )


def drop_header(records_col: str) -> Column:
    """Return all records except the first."""
    return expr(f"slice({records_col}, 2, size({records_col}))")


def is_invalid_header(
    header_col: str, allowed: Sequence[str], required: Sequence[str]
) -> Column:
    """Return true if the header has an unknown or duplicate column, or lacks a required one."""
    known_sql = f"array_intersect({header_col}, {_array_sql(allowed)})"
    missing_sql = f"array_except({_array_sql(required)}, {header_col})"
    return expr(f"size({known_sql}) < size({header_col}) OR size({missing_sql}) > 0")


def map_records_to_columns(
    chunks_df: DataFrame, column_names: Sequence[str]
) -> DataFrame:
    """Explode rows of `header` and `records` into one row per `record`, with `number` and `fields`.

    Each name in `column_names` becomes a string column, which is null if the header or the record
    lacks that field. An input row with no records produces one row with a null `record`.
    """
    indices_sql = f"transform({_array_sql(column_names)}, name -> int(array_position(header, name)) - 1)"
    column_exprs = (
        f"{_unquote_sql(f'get(fields, places[{i}])')} AS {name}"
        for i, name in enumerate(column_names)
    )
    return (
        chunks_df.selectExpr("*", f"{indices_sql} AS places")
        .selectExpr("*", "posexplode_outer(records) AS (number, record)")
        .selectExpr("*", f"{_fields('record')} AS fields")
        .selectExpr("*", *column_exprs)
    )


def _fields(record_sql: str) -> str:
    quoted_split_sql = f"regexp_extract_all({record_sql} || ',', r'({_FIELD}),', 1)"
    return f"""IF(contains({record_sql}, '"'), {quoted_split_sql}, split({record_sql}, ','))"""


def _unquote_sql(field_sql: str) -> str:
    stripped_sql = f"substr({field_sql}, 2, length({field_sql}) - 2)"
    return f"""IF({field_sql} LIKE '"%"', replace({stripped_sql}, '""', '"'), {field_sql})"""


def _array_sql(names: Sequence[str]) -> str:
    return f"array({', '.join(map(repr, names))})"
