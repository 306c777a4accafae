-- Customer records typed by the declared customer schema (empty cells are NULL).
typed_customers AS (
    SELECT
        file_id,
        NULLIF(customer_id, '') AS customer_id,
        NULLIF(first_name, '') AS first_name,
        NULLIF(last_name, '') AS last_name,
        NULLIF(email, '') AS email,
        NULLIF(phone, '') AS phone,
        CASE WHEN regexp_full_match(age, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(age) AS INTEGER) END AS age,
        NULLIF(country, '') AS country,
        CASE WHEN regexp_full_match(updated_timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?Z?')
             THEN try_cast(replace(replace(updated_timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS updated_timestamp,
        NULLIF(state, '') AS state
    FROM customer_records
)
