-- Order lines landed at least twice with identical content.
SELECT order_id, customer_id, updated_at, CAST(count(*) AS BIGINT) AS copies,
       CAST(count(DISTINCT file_id) AS BIGINT) AS files
FROM order_records
GROUP BY order_id, customer_id, order_date, order_amount, order_status, payment_method,
         shipping_address, updated_at, extra_fields, raw_line
HAVING count(*) >= 2
