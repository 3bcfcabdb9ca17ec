WITH categories AS (
    SELECT
        upper(rtrim(category, ' ')) AS category,
        count(*) AS return_count,
        coalesce(sum(quantity_change), 0)::BIGINT AS units_returned,
        list_sort(list((transaction_date::DATE - order_date::DATE)::INT)) AS lags,
        list_sum(lags) AS lag_days
    FROM inventory_ledger
    JOIN products USING (product_id)
    JOIN store_orders ON order_id = reference_id
    WHERE upper(rtrim(transaction_type, ' ')) = 'RETURN'
        AND transaction_date IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1
)
SELECT
    * EXCLUDE (lags, lag_days),
    $ratio(lag_days, return_count) AS avg_lag_days,
    lags[(return_count + 1) // 2] AS median_lag_days,
    lags[(9 * return_count + 9) // 10] AS p90_lag_days,
    lags[return_count] AS max_lag_days
FROM categories
