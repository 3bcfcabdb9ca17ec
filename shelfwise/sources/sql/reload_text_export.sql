SELECT
    table_name,
    count(DISTINCT row_id) AS row_count,
    count(row_id) - count(text) AS null_cells,
    coalesce(sum(length(text)) FILTER (data_type = 'VARCHAR'), 0)::BIGINT AS text_chars,
    0::BIGINT AS differing_rows
FROM ${table_cells}
GROUP BY table_name
