-- Newest typed customer row per id: latest timestamp (NULL last), then greatest details.
WITH {typed_customers},
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY customer_id
        ORDER BY updated_timestamp DESC NULLS LAST, first_name DESC NULLS LAST, last_name DESC NULLS LAST,
                 email DESC NULLS LAST, country DESC NULLS LAST) AS rn
    FROM typed_customers WHERE customer_id IS NOT NULL
)
SELECT customer_id, first_name, last_name, email, country, updated_timestamp FROM ranked WHERE rn = 1
