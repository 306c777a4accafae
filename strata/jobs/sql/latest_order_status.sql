-- Per order id: its event count and the status of its newest event.
WITH {typed_orders},
ranked AS (
    SELECT order_id, order_status, updated_at,
           count(*) OVER (PARTITION BY order_id) AS events,
           row_number() OVER (PARTITION BY order_id
                              ORDER BY updated_at DESC NULLS LAST, order_status DESC NULLS LAST) AS rn
    FROM checked_orders WHERE order_id IS NOT NULL
)
SELECT order_id, CAST(events AS BIGINT) AS events, order_status AS latest_status, updated_at AS latest_at
FROM ranked WHERE rn = 1
