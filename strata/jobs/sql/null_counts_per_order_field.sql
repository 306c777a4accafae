-- Per declared order field: typed values that are NULL, and all rows.
WITH {typed_orders}
SELECT field, CAST(nulls AS BIGINT) AS nulls, CAST(rows AS BIGINT) AS rows
FROM (
    SELECT count(*) AS rows,
        count_if(order_id IS NULL) AS order_id, count_if(customer_id IS NULL) AS customer_id,
        count_if(order_date IS NULL) AS order_date, count_if(order_amount IS NULL) AS order_amount,
        count_if(order_status IS NULL) AS order_status, count_if(payment_method IS NULL) AS payment_method,
        count_if(shipping_address IS NULL) AS shipping_address, count_if(updated_at IS NULL) AS updated_at
    FROM checked_orders
) UNPIVOT (nulls FOR field IN (order_id, customer_id, order_date, order_amount, order_status,
                               payment_method, shipping_address, updated_at))
