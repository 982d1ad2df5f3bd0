"""DuckDB reference queries for the `upkeep` jobs whose results do not depend on file layout."""

ARCHIVE_OLD_ORDERS = """
WITH old AS (SELECT order_id FROM stored_orders WHERE order_purchase_timestamp < '2018-01-01')
SELECT IF(order_id IN (FROM old), 'archive', 'store') AS location, order_id,
       count(*) FILTER (entity = 'orders') AS order_rows,
       count(*) FILTER (entity = 'payments') AS payment_rows,
       count(*) FILTER (entity = 'reviews') AS review_rows,
       sum(paid)::DECIMAL(20,2) AS paid_total
FROM (SELECT order_id, 'payments' AS entity, payment_value AS paid FROM stored_payments
      UNION ALL SELECT order_id, 'orders', 0 FROM stored_orders
      UNION ALL SELECT order_id, 'reviews', 0 FROM stored_reviews)
GROUP BY ALL"""
