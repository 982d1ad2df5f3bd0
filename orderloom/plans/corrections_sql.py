"""DuckDB SQL equivalents of the `corrections` plans."""

from orderloom.operators.cleaning_sql import (
    clean_table_sql,
    is_first,
    key,
    stored_columns_sql,
    union,
)
from orderloom.plans.corrections import COUNTED_COLUMNS
from orderloom.plans.reports_sql import PURCHASE_MONTH
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, Table

_VALID_RESENT_ORDERS = f"(FROM {clean_table_sql('resent', ORDERS)} WHERE fault IS NULL)"
ORDERS_AFTER_RESEND = f"""(
    SELECT order_id FROM stored_orders UNION SELECT order_id FROM {_VALID_RESENT_ORDERS})"""


def _upsert_sql(table: Table) -> str:
    is_unchanged = " AND ".join(
        f"s.{name} IS NOT DISTINCT FROM w.{name}" for name in table.columns
    )
    join_condition = " AND ".join(f"s.{name} = w.{name}" for name in table.key)
    return f"""
        WITH winners AS MATERIALIZED (
            SELECT {stored_columns_sql(table)} FROM {clean_table_sql("resent", table)}
            WHERE fault IS NULL AND order_id IN {ORDERS_AFTER_RESEND}
            QUALIFY {is_first(table, "row_pos DESC")})
        SELECT w.*, CASE WHEN s.{table.key[0]} IS NULL THEN 'inserted'
                         WHEN {is_unchanged} THEN 'unchanged' ELSE 'updated' END AS action
        FROM winners w LEFT JOIN stored_{table.name} s ON {join_condition}
        UNION ALL
        SELECT *, 'untouched' FROM stored_{table.name} ANTI JOIN winners USING ({key(table)})"""


UPSERT_ORDERS = _upsert_sql(ORDERS)

UPSERT_PAYMENTS = f"""
SELECT m.*, (m.payment_value - coalesce(s.payment_value, 0))::DECIMAL(11,2) AS value_change
FROM ({_upsert_sql(PAYMENTS)}) m LEFT JOIN stored_payments s USING ({key(PAYMENTS)})"""

UPSERT_REVIEWS = _upsert_sql(REVIEWS)

ORDER_FIELD_CHANGES = f"WITH merged AS ({UPSERT_ORDERS})" + union(
    f"""SELECT order_id, '{name}' AS column_name, s.{name}::VARCHAR AS old_value,
               m.{name}::VARCHAR AS new_value
        FROM stored_orders s JOIN merged m USING (order_id)
        WHERE s.{name} IS DISTINCT FROM m.{name}""" for name in ORDERS.columns[1:]
)

ORDER_STATUS_HISTORY = f"""
WITH seen AS (
    SELECT order_id, order_status, NULL AS row_pos FROM stored_orders
    UNION ALL SELECT order_id, order_status, row_pos FROM {_VALID_RESENT_ORDERS}),
starts AS (
    FROM seen QUALIFY order_status IS DISTINCT FROM
        lag(order_status) OVER (PARTITION BY order_id ORDER BY row_pos NULLS FIRST))
SELECT order_id, (row_number() OVER periods)::INT AS version, order_status, row_pos AS from_row_pos,
       lead(row_pos) OVER periods AS to_row_pos, to_row_pos IS NULL AS is_current
FROM starts WINDOW periods AS (PARTITION BY order_id ORDER BY row_pos NULLS FIRST)"""

REPORTS_INCREMENTAL_REFRESH = union(
    f"""SELECT '{name}' AS column_name, value::VARCHAR AS value,
               count(*) FILTER (NOT merged) AS count_before, count(*) FILTER (merged) AS count_after
        FROM (SELECT {name} AS value, false AS merged FROM stored_{table.name}
              UNION ALL SELECT {name}, true FROM ({_upsert_sql(table)}))
        GROUP BY value""" for table, name in COUNTED_COLUMNS.items()
)

MONTHLY_FOLDERS_REFRESH = f"""
WITH merged AS ({UPSERT_ORDERS}),
placed AS (
    SELECT {PURCHASE_MONTH} AS purchase_month, order_status, action, true AS is_after FROM merged
    UNION ALL
    SELECT {PURCHASE_MONTH}, order_status, action, false
    FROM stored_orders JOIN (SELECT order_id, action FROM merged) USING (order_id))
SELECT purchase_month, count(*) FILTER (NOT is_after) AS rows_before,
       count(*) FILTER (is_after) AS rows_after,
       count(*) FILTER (is_after AND order_status = 'delivered') AS delivered_after,
       bool_or(action IN ('inserted', 'updated')) AS rewritten
FROM placed GROUP BY purchase_month"""
