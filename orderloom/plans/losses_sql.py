"""DuckDB SQL equivalents of the `losses` plans."""

from orderloom.operators.cleaning_sql import (
    KNOWN_ORDERS,
    clean_table_sql,
    is_first,
    key,
    parse_field_sql,
    null_if_missing,
    union,
)
from orderloom.tables import PAYMENTS, REVIEWS, TABLES, Table


def _duplicate_count_sql(table: Table) -> str:
    parsed_key = ", ".join(parse_field_sql(table.field(name)) for name in table.key)
    return f"""
        SELECT '{table.name}' AS entity, n AS rows_read, n - n_as_read AS duplicates_before,
               n - n_cleaned AS duplicates_removed, n_cleaned AS rows_kept,
               greatest(n_without_id - 1, 0) AS null_id_duplicates
        FROM (SELECT count(*) AS n, count(DISTINCT row({parsed_key})) AS n_as_read,
                     count(*) FILTER ({null_if_missing(table.key[0])} IS NULL) AS n_without_id,
                     (SELECT count(DISTINCT row({key(table)}))
                      FROM {clean_table_sql("export", table)}) AS n_cleaned
              FROM export_{table.name})"""


def _duplicate_rows_sql(table: Table) -> str:
    diff_exprs = ", ".join(
        f"IF({name} IS DISTINCT FROM first_value({name}) OVER same_key, '{name}', NULL)"
        for name in table.columns
    )
    return f"""
        SELECT '{table.name}' AS entity, row_pos, min(row_pos) OVER same_key AS first_row_pos,
               count(*) OVER (PARTITION BY {key(table)}) AS copies,
               concat_ws(',', {diff_exprs}) AS differing_columns
        FROM {clean_table_sql("export", table)}
        WINDOW same_key AS (PARTITION BY {key(table)} ORDER BY row_pos)
        QUALIFY copies > 1"""


DUPLICATE_COUNT = union(map(_duplicate_count_sql, TABLES))

DUPLICATE_ROWS = union(map(_duplicate_rows_sql, TABLES))

ORPHAN_ROWS = f"""
WITH known AS {KNOWN_ORDERS},
children AS (
    SELECT *, coalesce(order_id IN (FROM known), false) AS is_known FROM (
        SELECT 'payments' AS entity, row_pos, order_id, NULL AS review_id
        FROM {clean_table_sql("export", PAYMENTS)}
        UNION ALL SELECT 'reviews', row_pos, order_id, review_id FROM {clean_table_sql("export", REVIEWS)}))
SELECT entity, row_pos, order_id,
       CASE WHEN order_id IS NULL THEN 'missing_id'
            WHEN lower(trim(order_id, ' ')) IN (SELECT lower(trim(order_id, ' ')) FROM known)
            THEN 'near_match' ELSE 'unknown_order' END AS reason,
       review_id IS NOT NULL AND row_pos = min(row_pos) OVER copies
           AND bool_or(is_known) OVER copies AS hides_valid_copy
FROM children WINDOW copies AS (PARTITION BY review_id) QUALIFY NOT is_known"""

PAYMENT_RECONCILIATION = f"""
WITH judged AS (
    SELECT row_pos, payment_type, payment_value,
           CASE WHEN NOT {is_first(PAYMENTS)} THEN 'duplicate'
                WHEN order_id IN {KNOWN_ORDERS} THEN 'kept' ELSE 'orphan' END AS fate
    FROM {clean_table_sql("export", PAYMENTS)}),
filled AS (
    SELECT row_pos FROM export_payments WHERE {parse_field_sql(PAYMENTS.field("payment_value"))} IS NULL)
SELECT payment_type, fate, count(*) AS payments, sum(payment_value)::DECIMAL(38,2) AS total_value,
       count(filled.row_pos) AS zero_filled
FROM judged LEFT JOIN filled ON filled.row_pos = judged.row_pos GROUP BY ALL"""
