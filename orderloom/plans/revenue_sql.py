"""DuckDB reference queries for the jobs in `revenue`."""

from orderloom.plans.reports_sql import PURCHASE_MONTH

ORDER_SUMMARY_TABLE = """
WITH paid AS (
    SELECT order_id, count(*) AS n_payments, sum(payment_value) AS total,
           first(payment_type ORDER BY payment_value DESC, payment_sequential) AS main_payment_type
    FROM stored_payments GROUP BY order_id),
reviewed AS (
    SELECT order_id, count(*) AS n_reviews,
           last(review_score ORDER BY review_creation_date, review_answer_timestamp NULLS FIRST,
                                      review_id) AS latest_score
    FROM stored_reviews GROUP BY order_id)
SELECT order_id, customer_id, order_status, coalesce(n_payments, 0) AS payment_count,
       coalesce(total, 0)::DECIMAL(20,2) AS paid_total, main_payment_type,
       coalesce(n_reviews, 0) AS review_count, latest_score,
       (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivery_days,
       (order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE)::INT AS days_late
FROM stored_orders LEFT JOIN paid USING (order_id) LEFT JOIN reviewed USING (order_id)"""

REVENUE_SUBTOTALS = f"""
SELECT purchase_month, order_status, payment_type, count(*) AS payments,
       count(DISTINCT order_id) AS orders, sum(payment_value)::DECIMAL(20,2) AS paid_total
FROM stored_payments
JOIN (SELECT *, {PURCHASE_MONTH} AS purchase_month FROM stored_orders) USING (order_id)
GROUP BY CUBE (purchase_month, order_status, payment_type) HAVING count(*) > 0"""

PAYMENT_METHOD_MIX = """
SELECT methods, count(*) AS orders, sum(n)::BIGINT AS payments,
       sum(total)::DECIMAL(20,2) AS paid_total, count(*) / sum(count(*)) OVER () AS order_share
FROM (SELECT string_agg(DISTINCT payment_type, '+' ORDER BY payment_type) AS methods,
             count(*) AS n, sum(payment_value) AS total
      FROM stored_payments GROUP BY order_id)
GROUP BY methods"""

INSTALLMENTS_DUE_BY_MONTH = f"""
WITH plans AS (
    SELECT {PURCHASE_MONTH} AS first_month, payment_type, (payment_value * 100)::BIGINT AS cents,
           IF(payment_installments BETWEEN 1 AND 120, payment_installments, 1) AS n
    FROM stored_payments JOIN stored_orders USING (order_id))
SELECT (first_month + to_months(k::INT))::DATE AS due_month, payment_type, count(*) AS installments,
       (sum(IF(k = 0, cents - (n - 1) * (cents // n), cents // n))::DECIMAL(20,0) * 0.01)
           ::DECIMAL(20,2) AS amount_due
FROM (SELECT *, unnest(range(n)) AS k FROM plans) GROUP BY ALL"""
