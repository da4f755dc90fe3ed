WITH daily AS (
    SELECT purchase_day, item, sum(quantity)::BIGINT AS total
    FROM dated_purchase_lines
    WHERE item IS NOT NULL AND quantity IS NOT NULL
    GROUP BY purchase_day, item
)
SELECT
    purchase_day::VARCHAR AS message_key,
    to_json(list({item: item, totalQuantity: total} ORDER BY total DESC, item)[:3])::VARCHAR
        AS message_value
FROM daily
GROUP BY purchase_day
