-- Per landed status text: allowed or not (NULL for NULL), and its record count.
SELECT order_status,
       order_status IN ('pending', 'processing', 'shipped', 'delivered', 'cancelled') AS allowed,
       CAST(count(*) AS BIGINT) AS rows
FROM order_records
GROUP BY order_status
