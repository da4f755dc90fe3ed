SELECT starting_day, starting_day + INTERVAL 24 HOURS AS next_day, sum(quantity)::BIGINT AS total_quantity
FROM dated_purchase_lines
GROUP BY starting_day
