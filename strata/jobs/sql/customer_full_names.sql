-- Per customer record: first name, a space, last name; NULL when either is missing.
WITH {typed_customers}
SELECT customer_id, first_name || ' ' || last_name AS full_name FROM typed_customers
