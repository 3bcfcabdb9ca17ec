-- Each ordering customer's measures and segment, by id.
WITH measures AS (
    SELECT
        customer_id,
        (DATE '2023-12-31' - max(order_date)::DATE)::INT AS recency_days,
        count(*) AS frequency_orders,
        sum(total_amount)::DECIMAL(18, 2) AS monetary_total
    FROM ${standing_orders}
    SEMI JOIN customers USING (customer_id)
    GROUP BY ALL
)
SELECT
    * EXCLUDE (scores),
    CASE
        WHEN scores = '444' THEN 'CHAMPION'
        WHEN scores LIKE '1__' THEN 'LOST'
        WHEN scores LIKE '_4_' THEN 'LOYAL'
        ELSE 'STANDARD'
    END AS customer_segment
FROM (
    SELECT *, concat(
        ntile(4) OVER (ORDER BY recency_days DESC NULLS LAST, customer_id),
        ntile(4) OVER (ORDER BY frequency_orders, customer_id),
        ntile(4) OVER (ORDER BY monetary_total NULLS FIRST, customer_id)
    ) AS scores
    FROM measures
)
