SELECT
    starting_day,
    starting_day + INTERVAL 24 HOURS AS ending_day,
    item AS products,
    sum(quantity)::BIGINT AS total_quantity
FROM dated_purchases
GROUP BY starting_day, item
