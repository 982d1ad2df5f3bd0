"""DuckDB SQL reference implementation of `consistency`."""

from orderloom.operators.cleaning_sql import MISSING_TOKENS_SQL, union

_FAULT_CONDITIONS = {
    "times_out_of_order": """
        order_approved_at < order_purchase_timestamp
        OR order_delivered_carrier_date < order_purchase_timestamp
        OR order_delivered_carrier_date < order_approved_at
        OR order_delivered_customer_date < order_purchase_timestamp
        OR order_delivered_customer_date < order_approved_at
        OR order_delivered_customer_date < order_delivered_carrier_date""",
    "estimate_before_purchase": """
        order_estimated_delivery_date::DATE < order_purchase_timestamp::DATE""",
    "delivered_without_time": """
        order_status = 'delivered' AND order_delivered_customer_date IS NULL""",
    "canceled_but_delivered": """
        order_status = 'canceled' AND order_delivered_customer_date IS NOT NULL""",
    "no_payment": """
        order_id NOT IN (SELECT order_id FROM stored_payments)""",
    "review_before_purchase": """
        EXISTS (FROM stored_reviews r WHERE r.order_id = o.order_id
                AND review_creation_date < order_purchase_timestamp::DATE)""",
}

ORDER_CONSISTENCY_FAULTS = union(
    f"SELECT order_id, '{fault}' AS fault, order_status FROM stored_orders o WHERE {condition}"
    for fault, condition in _FAULT_CONDITIONS.items()
)

PAYMENT_SEQUENCE_GAPS = """
SELECT *, gap_end::BIGINT - gap_start + 1 AS missing_payments
FROM (SELECT order_id,
             1 + lag(payment_sequential, 1, 0)
                 OVER (PARTITION BY order_id ORDER BY payment_sequential) AS gap_start,
             payment_sequential - 1 AS gap_end
      FROM stored_payments WHERE payment_sequential > 0)
WHERE gap_start <= gap_end"""

DOUBLE_CHARGE_SUSPECTS = """
SELECT order_id, payment_type, payment_installments, payment_value, count(*) AS charges,
       min(payment_sequential) AS first_sequence,
       (sum(payment_value) - min(payment_value))::DECIMAL(20,2) AS excess_value
FROM stored_payments WHERE payment_value > 0 AND payment_type != 'voucher'
GROUP BY ALL HAVING count(*) > 1"""

LINKED_ORDER_GROUPS = f"""
WITH RECURSIVE pairs AS (
    SELECT DISTINCT review_id, order_id FROM export_reviews
    WHERE review_id NOT IN {MISSING_TOKENS_SQL} AND order_id NOT IN {MISSING_TOKENS_SQL}),
anchored AS (SELECT order_id, min(order_id) OVER (PARTITION BY review_id) AS other FROM pairs),
links AS (FROM anchored UNION SELECT other, order_id FROM anchored),
reached(order_id, origin) AS (
    SELECT order_id, order_id FROM pairs
    UNION
    SELECT other, origin FROM reached JOIN links USING (order_id) WHERE other > origin),
members AS (SELECT order_id, min(origin) AS group_id FROM reached GROUP BY order_id),
sizes AS (
    SELECT group_id, count(DISTINCT order_id) AS group_orders,
           count(DISTINCT review_id) AS group_reviews
    FROM members JOIN pairs USING (order_id) GROUP BY group_id)
SELECT order_id, group_id, group_orders, group_reviews
FROM members JOIN sizes USING (group_id) WHERE group_orders > 1"""
