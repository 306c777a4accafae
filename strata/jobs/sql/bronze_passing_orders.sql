-- Typed orders passing every bronze drop rule: both ids present and nothing rescued.
WITH {typed_orders}
SELECT file_id, order_id, customer_id, order_date, order_amount, order_status, payment_method,
       shipping_address, updated_at, CAST(NULL AS VARCHAR) AS _rescued_data
FROM checked_orders
WHERE order_id IS NOT NULL AND customer_id IS NOT NULL AND NOT rescued
