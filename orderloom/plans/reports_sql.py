"""DuckDB SQL equivalents of the `reports` plans."""

from orderloom.operators.cleaning_sql import union

PURCHASE_MONTH = "CAST(date_trunc('month', order_purchase_timestamp) AS DATE)"


def mean(total: str, count: str) -> str:
    """Return SQL for `total / count`, computed in integer arithmetic.

    The result is rounded half away from zero to four decimal places.
    """
    rounded = f"sign({total}) * ((20000 * abs({total}) + {count}) // (2 * nullif({count}, 0)))"
    return f"CAST(CAST({rounded} AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(7,4))"


ORDERS_BY_STATUS = (
    "SELECT order_status, count(*) AS status_count FROM stored_orders GROUP BY ALL"
)

TOP_PAYMENT_TYPES = """
SELECT payment_type, count(*) AS payment_count FROM stored_payments
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 3"""

TOP_REVIEW_SCORES = """
SELECT review_score, count(*) AS orders_count FROM stored_reviews
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 3"""

TOP_ORDERS_BY_PAYMENTS = """
SELECT order_id, count(*) AS payment_count FROM stored_payments
GROUP BY ALL ORDER BY 2 DESC, 1 LIMIT 3"""

AVERAGE_REVIEW_SCORE = f"""
SELECT {mean("sum(review_score)", "count(*)")} AS average_review_score FROM stored_reviews"""

STANDARD_REPORTS = union(
    f"""SELECT '{name}' AS report, label::VARCHAR AS label, value::DECIMAL(24,4) AS value
        FROM ({query}) AS rows(label, value)"""
    for name, query in {
        "orders_by_status": ORDERS_BY_STATUS,
        "top_payment_types": TOP_PAYMENT_TYPES,
        "top_review_scores": TOP_REVIEW_SCORES,
        "top_orders_by_payments": TOP_ORDERS_BY_PAYMENTS,
        "average_review_score": f"SELECT 'all', * FROM ({AVERAGE_REVIEW_SCORE})",
    }.items()
)

REPORTS_FOLDED_LABELS = """
WITH spellings AS (
    SELECT 'order_status' AS column_name, order_status AS spelling, count(*) AS n
    FROM stored_orders GROUP BY order_status
    UNION ALL
    SELECT 'payment_type', payment_type, count(*) FROM stored_payments GROUP BY payment_type)
SELECT column_name, first(spelling ORDER BY n DESC, spelling) AS label,
       count(*) AS spellings, sum(n)::BIGINT AS row_count
FROM spellings GROUP BY column_name, lower(strip_accents(spelling))"""

TOP_THREE_BY_MONTH = union(
    f"""SELECT purchase_month, '{report_name}' AS report,
               row_number() OVER (PARTITION BY purchase_month ORDER BY n DESC, item)::INT AS place,
               item::VARCHAR AS label, n AS row_count
        FROM (SELECT {PURCHASE_MONTH} AS purchase_month, {label_col} AS item, count(*) AS n
              FROM {table_name} JOIN stored_orders USING (order_id) GROUP BY ALL)
        QUALIFY place <= 3"""
    for report_name, table_name, label_col in (
        ("top_payment_types", "stored_payments", "payment_type"),
        ("top_review_scores", "stored_reviews", "review_score"),
        ("top_orders_by_payments", "stored_payments", "order_id"),
    )
)
