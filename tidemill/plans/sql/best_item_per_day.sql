SELECT
    starting_day,
    starting_day + INTERVAL 24 HOURS AS ending_day,
    item,
    sum(quantity)::BIGINT AS total_quantity
FROM dated_purchases
WHERE item IS NOT NULL AND quantity IS NOT NULL
GROUP BY starting_day, item
QUALIFY row_number() OVER (PARTITION BY starting_day ORDER BY total_quantity DESC, item) = 1
