SELECT
    timezone('UTC', purchased_at)::DATE AS purchase_day,
    item,
    sum(copies)::BIGINT AS line_count,
    count(*) AS purchase_count,
    sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT purchase_id, purchased_at, item, quantity, count(*) AS copies
    FROM parsed_purchases
    WHERE COLUMNS(*) IS NOT NULL
    GROUP BY ALL
)
GROUP BY ALL
