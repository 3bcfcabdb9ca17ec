SELECT
    table_name,
    column_name,
    CASE data_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(data_type)
    END AS data_type,
    count(row_id) AS row_count,
    count(row_id) - count(text) AS null_count,
    count(*) FILTER (
        column_name IN ('status', 'transaction_type') AND text <> upper(rtrim(text, ' '))
    ) AS changed_count
FROM ${table_cells}
GROUP BY 1, 2, 3
