SELECT DISTINCT
    feed_id,
    sku,
    if(is_active_sent IS FALSE, true, is_active) AS is_active,
    is_active_sent IS FALSE AS defaulted
FROM product_feed
