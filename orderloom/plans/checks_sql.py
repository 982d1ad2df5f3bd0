"""DuckDB SQL reference implementation of `checks`."""

from orderloom.operators.cleaning_sql import (
    ALL_FIELDS,
    MISSING_TOKENS_SQL,
    clean_table_sql,
    key,
    over_limit,
    union,
    unreadable,
)
from orderloom.tables import CHILD_TABLES, ORDERS, PAYMENTS, REVIEWS, TABLES, Table


def _primary_key_check_sql(table: Table) -> str:
    invalid_key_condition = " OR ".join(
        unreadable(table.field(name)) for name in table.key
    )
    sequence = "payment_sequential" if table is PAYMENTS else "NULL"
    return f"""
        SELECT '{table.name}' AS entity, min(row_pos) AS first_row_pos, {table.key[0]} AS key_id,
               {sequence}::BIGINT AS payment_sequential,
               count(*) AS batch_rows, count(is_stored) > 0 AS already_stored
        FROM {clean_table_sql("resent", table)}
        LEFT JOIN (SELECT {key(table)}, true AS is_stored FROM stored_{table.name})
        USING ({key(table)})
        WHERE {table.key[0]} IS NOT NULL
          AND row_pos NOT IN (SELECT row_pos FROM resent_{table.name} WHERE {invalid_key_condition})
        GROUP BY {key(table)} HAVING batch_rows > 1 OR already_stored"""


def _folded_keys_check_sql(table: Table) -> str:
    return f"""
        SELECT '{table.name}' AS entity, key_id, min(key_id) OVER alike AS group_id,
               count(*) OVER alike AS spellings, is_stored, batch_rows
        FROM (SELECT key_id, bool_or(NOT resent) AS is_stored,
                     count(*) FILTER (resent) AS batch_rows
              FROM (SELECT {key(table)} AS key_id, false AS resent FROM stored_{table.name}
                    UNION ALL SELECT {key(table)}, true FROM resent_{table.name}
                    WHERE {key(table)} NOT IN {MISSING_TOKENS_SQL})
              GROUP BY key_id)
        WINDOW alike AS (PARTITION BY lower(strip_accents(key_id)))
        QUALIFY spellings > 1"""


CHECK_NOT_NULL = union(
    f"""SELECT '{table.name}' AS entity, '{field.name}' AS column_name, count(*) AS violations,
               min(row_pos) AS first_row_pos
        FROM {clean_table_sql("resent", table)} WHERE {field.name} IS NULL"""
    for table, field in ALL_FIELDS
    if field.required
)

CHECK_TYPE_BOUNDS = union(
    f"""SELECT '{table.name}' AS entity, '{field.name}' AS column_name, count(*) AS violations,
               (SELECT count(*) FROM resent_{table.name} WHERE {unreadable(field)}) AS bad_numbers,
               min(row_pos) AS first_row_pos
        FROM {clean_table_sql("resent", table)} WHERE {over_limit(field)}"""
    for table, field in ALL_FIELDS
    if field.has_limit
)

CHECK_PRIMARY_KEY = union(map(_primary_key_check_sql, TABLES))

CHECK_FOREIGN_KEY = union(
    f"""SELECT '{table.name}' AS entity, order_id, count(*) AS violations,
               min(row_pos) AS first_row_pos,
               coalesce(order_id IN (SELECT order_id FROM resent_orders), false) AS parent_in_batch
        FROM resent_{table.name} ANTI JOIN stored_orders USING (order_id)
        WHERE order_id NOT IN {MISSING_TOKENS_SQL} GROUP BY order_id"""
    for table in CHILD_TABLES
)

CHECK_FOLDED_KEYS = union(map(_folded_keys_check_sql, (ORDERS, REVIEWS)))
