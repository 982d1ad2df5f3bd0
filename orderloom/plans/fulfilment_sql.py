"""DuckDB SQL equivalents of the `fulfilment` plans."""

from orderloom.operators.cleaning_sql import union
from orderloom.plans.fulfilment import STAGES
from orderloom.plans.reports_sql import PURCHASE_MONTH

DELIVERY_FUNNEL_BY_MONTH = f"""
SELECT {PURCHASE_MONTH} AS purchase_month, count(*) AS orders, count(order_approved_at) AS approved,
       count(order_delivered_carrier_date) AS shipped,
       count(order_delivered_customer_date) AS delivered,
       count(*) FILTER (order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE)
           AS late,
       (delivered - late) / nullif(delivered, 0) AS on_time_rate
FROM stored_orders GROUP BY purchase_month"""

DELIVERY_STAGE_TIMES = union(
    f"""SELECT purchase_month, '{stage}' AS stage, n AS orders, list_avg(sorted) AS mean_seconds,
               sorted[(n + 1) // 2] AS median_seconds, sorted[(9 * n + 9) // 10] AS p90_seconds
        FROM (SELECT {PURCHASE_MONTH} AS purchase_month, count(*) AS n,
                     list_sort(list(date_sub('second', {start}, {end}))) AS sorted
              FROM stored_orders WHERE {end} >= {start} GROUP BY purchase_month)"""
    for stage, (start, end) in STAGES.items()
)

DAILY_ORDER_BACKLOG = """
WITH days AS (
    SELECT unnest(generate_series(min(order_purchase_timestamp::DATE),
                                  max(order_purchase_timestamp::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM stored_orders),
live AS (
    SELECT order_purchase_timestamp::DATE AS purchased, order_estimated_delivery_date::DATE AS due,
           coalesce(order_delivered_customer_date::DATE, 'infinity') AS delivered
    FROM stored_orders WHERE order_status NOT IN ('canceled', 'unavailable'))
SELECT day, count(purchased) AS open_orders, count(*) FILTER (due < day) AS overdue_orders
FROM days LEFT JOIN live ON purchased <= day AND day < delivered GROUP BY day"""
