-- Per customer record: whether the email has the accepted shape.
WITH {typed_customers}
SELECT customer_id, email,
       regexp_matches(email, '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+[.][A-Za-z]{2,}$') AS email_ok
FROM typed_customers
