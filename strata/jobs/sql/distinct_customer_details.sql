-- Distinct (id, names, email, country) combinations of typed customers.
WITH {typed_customers}
SELECT DISTINCT customer_id, first_name, last_name, email, country FROM typed_customers
