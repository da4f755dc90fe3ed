SELECT
    starting_day,
    item,
    sum(quantity)::BIGINT AS total_quantity,
    (rank() OVER (PARTITION BY starting_day ORDER BY total_quantity DESC))::INTEGER AS sales_rank
FROM dated_purchases
WHERE item IS NOT NULL AND quantity IS NOT NULL
GROUP BY starting_day, item
QUALIFY sales_rank <= 10
