-- Customer ids of bronze-passing orders that no customer record carries, with order counts.
WITH {typed_orders}
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders
FROM checked_orders o
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND NOT rescued
  AND NOT EXISTS (SELECT 1 FROM customer_records c WHERE c.customer_id = o.customer_id)
GROUP BY customer_id
