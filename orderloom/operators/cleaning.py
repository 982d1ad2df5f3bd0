"""Parse exported text records into typed rows and validate them against the store's schema.

Cleaned numbers use wider types than the store, so that out-of-range values can be reported
instead of overflowing. `to_stored_types` downcasts them after validation.
"""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    isnull,
    lit,
    size,
    struct,
    when,
)

from orderloom.functions import fields
from orderloom.tables import (
    AMOUNT,
    DATE,
    INT,
    NUMERIC_RANGES,
    ROW_POS,
    TEXT,
    TIME,
    TINYINT,
    Field,
    Table,
)

BAD_NUMBER = "bad_number"
TIMES_RECOVERED = "times_recovered"

_PARSERS = {
    TEXT: fields.parse_text,
    TIME: fields.parse_time,
    DATE: fields.parse_date,
    INT: fields.parse_integer,
    TINYINT: fields.parse_integer,
    AMOUNT: fields.parse_amount,
}


def parse_field(field: Field) -> Column:
    """Parse a raw field to its type, returning null if it is missing or unparseable."""
    return _PARSERS[field.data_type](field.name)


def clean_field(field: Field) -> Column:
    """Parse a raw field to its type, defaulting missing or unparseable numbers to 0."""
    return (
        coalesce(parse_field(field), lit(0)) if field.is_number else parse_field(field)
    )


def is_unreadable(field: Field) -> Column:
    """Return true if a raw timestamp, date or number is present but cannot be parsed."""
    return parse_field(field).isNull() & ~fields.is_missing(field.name)


def has_bad_number(fields_to_check: Iterable[Field]) -> Column:
    """Return true if any of the raw numeric fields is unparseable."""
    return any_of(is_unreadable(field) for field in fields_to_check if field.is_number)


def exceeds_column_limit(field: Field) -> Column:
    """Return true if a cleaned value exceeds its column's length or range; null for null input."""
    if field.is_number:
        min_value, max_value = NUMERIC_RANGES[field.data_type]
        return expr(f"{field.name} < {min_value} OR {field.name} > {max_value}")
    if field.max_bytes:
        return expr(f"octet_length({field.name}) > {field.max_bytes}")
    return expr(f"length({field.name}) > {field.max_chars}")


def fault(table: Table) -> Column:
    """Return the reason a cleaned row fails validation, or null if the row is valid."""
    has_null_required = any_of(isnull(name) for name in table.required_columns)
    is_over_limit = any_of(
        exceeds_column_limit(field) for field in table.fields if field.has_limit
    )
    return (
        when(col(BAD_NUMBER), "bad_number")
        .when(has_null_required, "null_required")
        .when(is_over_limit, "over_limit")
    )


def nullify_missing_tokens(raw_df: DataFrame, table: Table) -> DataFrame:
    """Replace missing-value tokens with null in every raw field, without converting types."""
    return raw_df.withColumns({name: fields.parse_text(name) for name in table.columns})


def parse_records(raw_df: DataFrame, table: Table) -> DataFrame:
    """Parse every raw field without filling missing numbers or rounding amounts."""
    parsers = _PARSERS | {AMOUNT: fields.parse_double}
    return raw_df.withColumns(
        {f.name: parsers[f.data_type](f.name) for f in table.fields}
    )


def recover_times(
    raw_df: DataFrame, table: Table, patterns: Sequence[str]
) -> DataFrame:
    """Rewrite unparseable times as ISO strings using the first matching Spark datetime pattern.

    Values that already parse are unchanged. `times_recovered` counts the rewritten values per row.
    """
    if isinstance(patterns, str):
        raise TypeError(f"give a list of patterns, such as [{patterns!r}]")
    if not (patterns and table.time_fields):
        return raw_df.withColumn(TIMES_RECOVERED, lit(0))

    def recover_field(field: Field) -> Column:
        candidates = (fields.to_iso(field.name, pattern) for pattern in patterns)
        return when(is_unreadable(field), coalesce(*candidates))

    recovered = col(TIMES_RECOVERED)
    time_cols = {
        f.name: coalesce(recovered[i], f.name) for i, f in enumerate(table.time_fields)
    }
    recovered_df = raw_df.withColumn(
        TIMES_RECOVERED, array(*map(recover_field, table.time_fields))
    )
    return recovered_df.withColumns(
        {**time_cols, TIMES_RECOVERED: size(array_compact(recovered))}
    )


def with_raw_record(raw_df: DataFrame, table: Table) -> DataFrame:
    """Add a `raw` struct with the original record, in case the row has to be quarantined."""
    return raw_df.withColumn("raw", struct(ROW_POS, *table.columns))


def clean_records(raw_df: DataFrame, table: Table) -> DataFrame:
    """Clean every table field and add a `bad_number` flag, preserving any other columns."""
    cleaned_cols = {field.name: clean_field(field) for field in table.fields}
    return raw_df.withColumns(
        {**cleaned_cols, BAD_NUMBER: has_bad_number(table.fields)}
    )


def fill_missing(raw_df: DataFrame, table: Table) -> DataFrame:
    """Like `clean_records`, but fill only missing numbers with 0; unparseable ones stay null."""
    cleaned_cols = {
        f.name: (
            when(~is_unreadable(f), clean_field(f)) if f.is_number else clean_field(f)
        )
        for f in table.fields
    }
    return raw_df.withColumns(
        {**cleaned_cols, BAD_NUMBER: has_bad_number(table.fields)}
    )


def to_stored_types(valid_df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Cast valid, cleaned rows to the table's column order and types, followed by `extra_cols`."""
    casts = (f"try_cast({f.name} AS {f.data_type}) AS {f.name}" for f in table.fields)
    return valid_df.selectExpr(*casts, *extra_cols)


def select_valid_rows(raw_df: DataFrame, table: Table, *extra_cols: str) -> DataFrame:
    """Clean raw records, drop the invalid ones and cast the rest to the stored types."""
    return to_stored_types(
        clean_records(raw_df, table).filter(fault(table).isNull()), table, *extra_cols
    )


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, lit(False))
