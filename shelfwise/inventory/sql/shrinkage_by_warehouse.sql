WITH months AS (
    SELECT
        warehouse_id,
        strftime(transaction_date, '%Y-%m') AS period,
        coalesce(sum(-units * unit_cost) FILTER (kind = 'DAMAGE'), 0)::DECIMAL(18, 2)
            AS damage_cost,
        coalesce(sum(-units * unit_cost) FILTER (kind = 'ADJUSTMENT'), 0)::DECIMAL(18, 2)
            AS recount_cost,
        coalesce(sum(abs(units) * unit_cost) FILTER (is_sale), 0)::DECIMAL(18, 2) AS cogs
    FROM (SELECT *, upper(rtrim(transaction_type, ' ')) AS kind FROM ${located_movements})
    WHERE kind IN ('SALE', 'DAMAGE', 'ADJUSTMENT') AND transaction_date IS NOT NULL
    GROUP BY ALL
)
SELECT *, $percent(damage_cost + recount_cost, cogs) AS shrinkage_percent
FROM months
