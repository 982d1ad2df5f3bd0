"""DuckDB SQL equivalents of the `customers` plans."""

from orderloom.plans.reports_sql import PURCHASE_MONTH

CUSTOMER_COHORTS = f"""
WITH dated AS (
    SELECT order_id, customer_id, {PURCHASE_MONTH} AS purchase_month,
           min({PURCHASE_MONTH}) OVER (PARTITION BY customer_id) AS cohort_month
    FROM stored_orders),
sizes AS (SELECT cohort_month, count(DISTINCT customer_id) AS size FROM dated GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, purchase_month)::INT AS months_since,
       count(DISTINCT customer_id) AS customers, count(DISTINCT order_id) AS orders,
       coalesce(sum(payment_value), 0)::DECIMAL(20,2) AS paid_total,
       count(DISTINCT customer_id) / min(size) AS retention
FROM dated JOIN sizes USING (cohort_month) LEFT JOIN stored_payments USING (order_id)
GROUP BY ALL"""

NEXT_ORDER_AFTER_REVIEW = """
WITH first_of_day AS (
    SELECT customer_id, order_purchase_timestamp::DATE AS day,
           first(order_id ORDER BY order_purchase_timestamp, order_id) AS next_order_id
    FROM stored_orders GROUP BY ALL)
SELECT review_id, review_score, r.customer_id, next_order_id,
       (day - review_creation_date)::INT AS days_to_next
FROM (FROM stored_reviews JOIN stored_orders USING (order_id)) r
ASOF LEFT JOIN first_of_day f ON r.customer_id = f.customer_id AND review_creation_date < day"""
