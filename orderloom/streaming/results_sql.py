"""DuckDB reference queries for each streaming job's expected output after all input has arrived."""

from orderloom.operators.cleaning_sql import (
    KNOWN_ORDERS,
    clean_table_sql,
    is_first,
    key,
    stored_columns_sql,
    union,
)
from orderloom.plans.corrections_sql import UPSERT_ORDERS
from orderloom.plans.reports_sql import TOP_ORDERS_BY_PAYMENTS, TOP_PAYMENT_TYPES, mean
from orderloom.tables import ORDERS, PAYMENTS, REVIEWS, Table


def _deduplicate_sql(table: Table, predicate: str = "true") -> str:
    return f"(FROM {clean_table_sql('export', table)} WHERE {predicate} QUALIFY {is_first(table)})"


def _appended_rows_sql(table: Table) -> str:
    return f"""
        SELECT {stored_columns_sql(table)}, row_pos
        FROM {_deduplicate_sql(table, "fault IS DISTINCT FROM 'bad_number'")}
        ANTI JOIN stored_{table.name} USING ({key(table)})
        WHERE fault IS NULL AND order_id IN {KNOWN_ORDERS}"""


STREAM_ORDERS_LOAD = _appended_rows_sql(ORDERS)

STREAM_PAYMENTS_LOAD = _appended_rows_sql(PAYMENTS)

STREAM_REVIEWS_AWAIT_ORDERS = f"""
SELECT review_id, order_id, review_score, customer_id, order_status,
       (review_creation_date - order_purchase_timestamp::DATE)::INT AS days_to_review
FROM {_deduplicate_sql(REVIEWS, "review_id IS NOT NULL")} JOIN {_deduplicate_sql(ORDERS)} USING (order_id)"""

STREAM_DAILY_ORDERS = f"""
SELECT order_purchase_timestamp::DATE AS purchase_day, order_status, count(*) AS orders,
       min(order_purchase_timestamp) AS first_purchase,
       max(order_purchase_timestamp) AS last_purchase
FROM {_deduplicate_sql(ORDERS, "order_id IS NOT NULL")}
WHERE order_purchase_timestamp IS NOT NULL AND order_status IS NOT NULL GROUP BY ALL"""

STREAM_STATUS_REPORT = f"""
SELECT order_status, count(*) AS status_count FROM ({UPSERT_ORDERS}) GROUP BY order_status"""

STREAM_PAYMENT_REPORTS = union(
    f"""SELECT '{report}' AS report,
               (row_number() OVER (ORDER BY payment_count DESC, label))::INT AS place, *
        FROM ({query}) AS counts(label, payment_count)"""
    for report, query in (
        ("top_payment_types", TOP_PAYMENT_TYPES),
        ("top_orders_by_payments", TOP_ORDERS_BY_PAYMENTS),
    )
)

STREAM_REVIEW_REPORTS = f"""
WITH counted AS {_deduplicate_sql(REVIEWS, "fault IS NULL")}
SELECT review_score::TINYINT AS review_score, count(*) AS reviews,
       (row_number() OVER (ORDER BY count(*) DESC, review_score))::INT AS place,
       (SELECT {mean("sum(review_score)", "count(*)")} FROM counted) AS overall_average
FROM counted GROUP BY counted.review_score"""
