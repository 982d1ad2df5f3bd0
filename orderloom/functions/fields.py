"""Parse exported string fields into timestamps and numbers, and detect missing values.

Each function takes the name of a string column. The parsers return null for missing or malformed
values. They are stricter than Spark's casts (which accept `2018` as a timestamp and `1e3` as an
amount), and their results do not depend on the session time zone or ANSI mode.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_count,
    regexp_substr,
    timestamp_add,
    trim,
    try_to_timestamp,
    unix_micros,
    when,
)

# Null markers written by spreadsheets and dataframe libraries. Matching is case-sensitive and
# applies to the whole field.
MISSING_TOKENS = (
    "",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "None",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_TOKEN_LIST = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
_TIME_OF_DAY_PATTERN = (
    r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)?"
)
_TIMESTAMP_PATTERN = rf" *(?!0000)\d\d\d\d-\d\d-\d\d(?:[ T]{_TIME_OF_DAY_PATTERN})? *"
_COMMON_TIMESTAMP_PATTERN = r"[12]\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
_NUMBER_PATTERN = r" *[+-]?\d{1,18}(?:\.\d+)? *"
_INTEGER_PATTERN = r" *[+-]?\d{1,18}(?:\.0+)? *"


def is_missing(name: str) -> Column:
    """Return true if the field is null or one of `MISSING_TOKENS`."""
    return expr(f"`{name}` IS NULL OR `{name}` IN ({_TOKEN_LIST})")


def parse_text(name: str) -> Column:
    """Return the text unchanged, or null if it is missing."""
    return expr(f"CASE WHEN `{name}` NOT IN ({_TOKEN_LIST}) THEN `{name}` END")


def parse_time(name: str) -> Column:
    """Parse an ISO date or timestamp as timestamp_ntz rounded to seconds, ignoring any offset."""
    trimmed = f"trim(`{name}`)"
    rounds_up = f"substr({trimmed}, 20, 2) BETWEEN '.5' AND '.9'"
    carry = f"IF({rounds_up}, INTERVAL 1 SECOND, INTERVAL 0 SECOND)"
    rounded = f"try_cast(left({trimmed}, 19) AS timestamp_ntz) + {carry}"
    return _match_first_pattern(
        name,
        {
            _COMMON_TIMESTAMP_PATTERN: f"try_cast(`{name}` AS timestamp_ntz)",
            _TIMESTAMP_PATTERN: rounded,
        },
    )


def parse_date(name: str) -> Column:
    """Parse an ISO date or timestamp as a date, truncating rather than rounding the time of day."""
    return _match_first_pattern(
        name, {_TIMESTAMP_PATTERN: f"try_cast(left(trim(`{name}`), 10) AS date)"}
    )


def to_iso(name: str, pattern: str) -> Column:
    """Convert a timestamp in a zone-less Spark datetime pattern to an ISO string, or else null.

    The year must be between 1 and 9999 and unsigned, even though Spark accepts signed years.
    """
    timestamp = try_to_timestamp(concat(lit("Z "), trim(name)), lit(f"X {pattern}"))
    epoch = expr("TIMESTAMP_NTZ '1970-01-01'")
    iso_string = timestamp_add("MICROSECOND", unix_micros(timestamp), epoch).cast(
        "string"
    )
    is_unsigned = regexp_count(name, lit("[+-]")) <= pattern.count("+") + pattern.count(
        "-"
    )
    return when(is_unsigned, regexp_substr(iso_string, lit(r"^(?!0000)\d{4}-.*")))


def parse_integer(name: str) -> Column:
    """Parse a whole number as bigint, accepting `2.0` but not `3.5`."""
    integer_part = f"substring_index(trim(`{name}`), '.', 1)"
    return _match_first_pattern(
        name, {_INTEGER_PATTERN: f"try_cast({integer_part} AS bigint)"}
    )


def parse_amount(name: str) -> Column:
    """Parse an exact decimal rounded half away from zero to cents, so `1.005` becomes 1.01."""
    return _match_first_pattern(
        name, {_NUMBER_PATTERN: f"try_cast(`{name}` AS decimal(21,2))"}
    )


def parse_double(name: str) -> Column:
    """Parse a number as a double, without rounding to cents."""
    return _match_first_pattern(
        name, {_NUMBER_PATTERN: f"try_cast(`{name}` AS double)"}
    )


def exceeds_scale(name: str, places: int = 0) -> Column:
    """Return true if a valid timestamp or number has a non-zero digit beyond `places` decimals."""
    return col(name).rlike(rf"\.\d{{{places}}}0*[1-9]")


def has_time_of_day(name: str) -> Column:
    """Return true if a valid timestamp has a time component other than midnight."""
    return col(name).rlike(r"\d[ T][0:.]*[1-9]")


def _match_first_pattern(name: str, sql_by_pattern: dict[str, str]) -> Column:
    """Return the expression for the first pattern matching the whole field, or null if none do."""
    cases = (
        rf"WHEN `{name}` RLIKE r'\A{pattern}\z' THEN {sql}"
        for pattern, sql in sql_by_pattern.items()
    )
    return expr(f"CASE {' '.join(cases)} END")
