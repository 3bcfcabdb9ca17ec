SELECT
    table_name,
    offered.row_count AS rows_read,
    stored.row_count AS rows_stored,
    rows_read - rows_stored AS rows_rejected
FROM ${store_tables} AS offered
JOIN ${database_counts} AS stored ON kind = 'table' AND name = table_name
