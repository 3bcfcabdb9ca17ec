-- Each number typed into a price list, rounded to two places, or what is wrong with it.
WITH cells AS (
    UNPIVOT (SELECT DISTINCT feed_id, unit_cost, unit_price, weight_kg FROM product_feed)
    ON unit_cost, unit_price, weight_kg INTO NAME column_name VALUE typed
)
SELECT
    feed_id,
    column_name,
    try_cast(regexp_extract(typed, '-?[0-9]+(\.[0-9]{1,3})?') AS DECIMAL(30, 3))
        ::DECIMAL(30, 2) AS number,
    CASE
        WHEN NOT regexp_full_match(typed, ' *-?[0-9]+(\.[0-9]+)? *') THEN 'NOT_A_NUMBER'
        WHEN number IS NULL OR abs(number) >= if(column_name = 'weight_kg', 1000, 100000000)
            THEN 'OUT_OF_RANGE'
    END AS problem
FROM cells
