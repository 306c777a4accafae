-- Order records typed by the declared order schema; `rescued` tells whether anything was rescued.
typed_orders AS (
    SELECT
        file_id,
        order_id,
        customer_id,
        CASE WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             THEN try_cast(order_date AS DATE) END AS order_date,
        CASE WHEN regexp_full_match(order_amount, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)')
             THEN try_cast(order_amount AS DECIMAL(12, 2)) END AS order_amount,
        order_status,
        payment_method,
        shipping_address,
        CASE WHEN regexp_full_match(updated_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?')
             THEN try_cast(replace(replace(updated_at, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS updated_at,
        raw_line,
        extra_fields,
        order_date AS raw_order_date,
        order_amount AS raw_order_amount,
        updated_at AS raw_updated_at
    FROM order_records
),
checked_orders AS (
    SELECT *,
        raw_line IS NOT NULL
        OR (raw_order_date IS NOT NULL AND order_date IS NULL)
        OR (raw_order_amount IS NOT NULL AND order_amount IS NULL)
        OR (raw_updated_at IS NOT NULL AND updated_at IS NULL)
        OR (extra_fields IS NOT NULL AND extra_fields <> '{}') AS rescued
    FROM typed_orders
)
