SELECT first_name, last_name, segments.* EXCLUDE (customer_id)
FROM ${customer_segments} AS segments
JOIN customers USING (customer_id)
