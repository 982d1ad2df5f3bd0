"""DuckDB SQL equivalents of the `rehearsals` plans."""

from orderloom.operators.cleaning_sql import (
    ALL_FIELDS,
    clean_table_sql,
    is_first,
    key,
    parse_field_sql,
    stored_columns_sql,
    union,
    unreadable,
)
from orderloom.plans.reports_sql import STANDARD_REPORTS
from orderloom.tables import TABLES, TEXT, Field, Table

_CLEANED_CTES = ", ".join(
    f"clean_{table.name} AS {clean_table_sql('export', table)}" for table in TABLES
)


def _load_ctes(baseline: str, run: str, stops: bool = True) -> str:
    """Build CTEs `<run>_<table>` and `<run>_audit_<table>` for a load into `<baseline>_<table>`."""
    ctes, skip_condition = [], "false"
    for table in TABLES:
        name = table.name
        has_order = (
            f"order_id IN (SELECT order_id FROM {run}_orders)"
            if table.parent
            else "true"
        )
        ctes.append(
            f"""
        {run}_firsts_{name} AS (FROM clean_{name} QUALIFY {is_first(table)}),
        {run}_batch_{name} AS (FROM {run}_firsts_{name} WHERE {has_order}),
        {run}_audit_{name} AS (
            SELECT '{name}' AS entity,
                   (SELECT count(*) FROM clean_{name}) AS n_read,
                   (SELECT count(*) FROM {run}_firsts_{name}) AS n_firsts,
                   (SELECT count(*) FROM {run}_batch_{name}) AS n_batch,
                   (SELECT count(*) FROM {run}_batch_{name}
                    SEMI JOIN {baseline}_{name} USING ({key(table)})) AS n_taken,
                   CASE WHEN {skip_condition} THEN 'not_run'
                        WHEN EXISTS (FROM clean_{name} WHERE fault = 'bad_number') THEN 'unreadable'
                        WHEN NOT EXISTS (FROM {run}_batch_{name}) THEN 'empty'
                        WHEN EXISTS (FROM {run}_batch_{name} WHERE fault IS NOT NULL)
                          OR EXISTS (FROM {run}_batch_{name}
                                     SEMI JOIN {baseline}_{name} USING ({key(table)})) THEN 'refused'
                        ELSE 'loaded' END AS outcome),
        {run}_{name} AS (
            FROM {baseline}_{name} UNION ALL
            SELECT {stored_columns_sql(table)} FROM {run}_batch_{name}
            WHERE fault IS NULL AND (SELECT outcome FROM {run}_audit_{name}) = 'loaded')"""
        )
        if stops:
            skip_condition = (
                f"(SELECT outcome FROM {run}_audit_{name}) NOT IN ('loaded', 'empty')"
            )
    audit_sql = union(
        f"""SELECT *, outcome NOT IN ('not_run', 'unreadable') AS was_read,
                   IF(outcome = 'loaded', n_batch, 0) AS rows_appended,
                   (SELECT count(*) FROM {run}_{table.name}) AS rows_stored
            FROM {run}_audit_{table.name}""" for table in TABLES
    )
    return ",".join([*ctes, f"{run}_audit AS ({audit_sql})"])


def _describe_column_sql(table: Table, field: Field) -> str:
    key_position = (
        table.key.index(field.name) + 1 if field.name in table.key else "NULL"
    )
    parent = "'orders'" if table.parent and field.name == "order_id" else "NULL"
    return f"""
        SELECT '{table.name}' AS entity, '{field.name}' AS column_name,
               {table.fields.index(field) + 1} AS position, '{field.data_type}' AS data_type,
               {field.required} AS required, {key_position}::INT AS key_position,
               {parent}::VARCHAR AS parent_table, count({field.name}) AS filled_rows
        FROM stored_{table.name}"""


def _control_totals_sql(table: Table, field: Field) -> str:
    name = field.name
    control_value = (
        f"length({name})" if field.data_type == TEXT else f"epoch({name})::BIGINT"
    )
    return f"""
        SELECT '{table.name}' AS entity, '{name}' AS column_name, count(*) AS row_count,
               count({name}) AS filled_rows, count(DISTINCT {name}) AS distinct_values,
               coalesce(sum({name if field.is_number else control_value}), 0)::DECIMAL(38,2)
                   AS control_total
        FROM after_{table.name}"""


def _recover_timestamp_sql(field: Field) -> str:
    trimmed = f"trim({field.name}, ' ')"
    iso_replacements = {
        r"(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)": r"\3-\2-\1 \4:00",
        r"(\d{4}-\d\d-\d\d \d\d:\d\d)": r"\1:00",
        r"(\d{4})/(\d\d)/(\d\d)": r"\1-\2-\3",
    }
    when_clauses = " ".join(
        f"WHEN regexp_full_match({trimmed}, '{pattern}') THEN regexp_replace({trimmed}, '{pattern}', '{replacement}')"
        for pattern, replacement in iso_replacements.items()
    )
    return f"CASE {when_clauses} ELSE {field.name} END AS {field.name}"


def _declared_format_ctes(table: Table) -> str:
    columns = ", ".join(
        _recover_timestamp_sql(f) if f in table.time_fields else f.name
        for f in table.fields
    )
    return f"""declared_{table.name} AS (SELECT row_pos, {columns} FROM export_{table.name}),
               clean_{table.name} AS {clean_table_sql("declared", table)}"""


def _format_audit_sql(table: Table) -> str:
    name, time_fields = table.name, table.time_fields
    invalid_per_row = " + ".join(
        ["0", *(f"{unreadable(field)}::INT" for field in time_fields)]
    )
    invalid_before, invalid_after = (
        f"(SELECT coalesce(sum({invalid_per_row}), 0)::BIGINT FROM {source}_{name})"
        for source in ("export", "declared")
    )
    parsed_key = ", ".join(parse_field_sql(table.field(column)) for column in table.key)
    duplicate_count = (
        f"(SELECT count(*) - count(DISTINCT row({parsed_key})) FROM export_{name})"
    )
    orphan_count = (
        f"(SELECT count(*) FROM clean_{name} ANTI JOIN after_orders USING (order_id))"
    )
    epoch_seconds = " + ".join(
        ["0", *(f"coalesce(epoch({field.name})::BIGINT, 0)" for field in time_fields)]
    )
    return f"""
        SELECT entity, outcome, IF(was_read, {invalid_before} - {invalid_after}, NULL) AS times_recovered,
               IF(was_read, {invalid_after}, NULL) AS times_bad,
               IF(was_read, {duplicate_count}, NULL) AS duplicates_before,
               IF(was_read, {orphan_count if table.parent else 0}, NULL) AS orphans_before,
               rows_appended,
               (SELECT coalesce(sum({epoch_seconds}), 0)::DECIMAL(38,0) FROM after_{name}) AS time_total
        FROM after_audit WHERE entity = '{name}'"""


_AFTER_LOAD = f"WITH {_CLEANED_CTES}, {_load_ctes('stored', 'after')}"
_AFTER_SEPARATE_LOADS = (
    f"WITH {_CLEANED_CTES}, {_load_ctes('stored', 'after', stops=False)}"
)
_EMPTY_TABLE_CTES = ", ".join(
    f"empty_{table.name} AS (SELECT {stored_columns_sql(table)} FROM clean_{table.name} WHERE false)"
    for table in TABLES
)
AFTER_FIRST_LOAD = (
    f"WITH {_CLEANED_CTES}, {_EMPTY_TABLE_CTES}, {_load_ctes('empty', 'after')}"
)

CREATE_STORE = union(_describe_column_sql(table, field) for table, field in ALL_FIELDS)

ETL_ORDERS = f"{_AFTER_SEPARATE_LOADS} SELECT * FROM after_orders"
ETL_PAYMENTS = f"{_AFTER_SEPARATE_LOADS} SELECT * FROM after_payments"
ETL_REVIEWS = f"{_AFTER_SEPARATE_LOADS} SELECT * FROM after_reviews"

ETL_END_TO_END = f"""{_AFTER_LOAD}
SELECT entity, outcome, IF(was_read, n_read, NULL) AS rows_read,
       IF(was_read, n_read - n_firsts, NULL) AS duplicates_removed,
       IF(was_read, n_firsts - n_batch, NULL) AS orphans_removed, rows_appended, rows_stored
FROM after_audit"""

ETL_DECLARED_LAYOUTS = f"""WITH {", ".join(map(_declared_format_ctes, TABLES))}, {_load_ctes("stored", "after")}
{union(map(_format_audit_sql, TABLES))}"""

ETL_THEN_REPORTS = f"{AFTER_FIRST_LOAD} {STANDARD_REPORTS.replace('stored_', 'after_')}"

ETL_RERUN_REFUSED = f"""{_AFTER_LOAD}, {_load_ctes("after", "again")}
SELECT run_number, entity, outcome, IF(was_read, n_taken, NULL) AS keys_already_stored,
       rows_appended, rows_stored
FROM (SELECT 1 AS run_number, * FROM after_audit UNION ALL SELECT 2, * FROM again_audit)"""

ETL_RESUME_AFTER_STOP = f"""{_AFTER_LOAD}
SELECT entity, rows_stored - IF(entity = 'orders', 0, rows_appended) AS rows_at_stop,
       IF(entity = 'orders', 0, rows_appended) AS rows_appended_on_restart,
       rows_stored, rows_stored AS distinct_keys
FROM after_audit"""

ETL_TO_SQL_DATABASE = _AFTER_LOAD + union(
    _control_totals_sql(table, field) for table, field in ALL_FIELDS
)

_BACKUP_EXPORT_CTES = ", ".join(f"""clean_{table.name} AS (
            WITH backup_{table.name} AS (
                SELECT row_number() OVER () AS row_pos, COLUMNS(*)::VARCHAR
                FROM stored_{table.name})
            FROM {clean_table_sql("backup", table)})""" for table in TABLES)

BACKUP_ROUND_TRIP = (
    f"WITH {_BACKUP_EXPORT_CTES}, {_EMPTY_TABLE_CTES}, {_load_ctes('empty', 'after')}"
    + union(
        f"""SELECT entity, outcome, (SELECT count(*) FROM stored_{table.name}) AS rows_stored,
               (SELECT count(*) FROM (FROM stored_{table.name} INTERSECT FROM after_{table.name}))
                   AS rows_restored_exactly
        FROM after_audit_{table.name}"""
        for table in TABLES
    )
)
