SELECT
    table_name,
    count(DISTINCT row_id) AS row_count,
    min(row_id) AS min_id,
    max(row_id) AS max_id,
    count(row_id) - count(text) AS null_cells
FROM ${table_cells}
GROUP BY table_name
