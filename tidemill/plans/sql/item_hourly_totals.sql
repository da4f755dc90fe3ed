SELECT
    hour_start AS window_start,
    hour_start + INTERVAL 1 HOUR AS window_end,
    item,
    sum(quantity)::BIGINT AS total_quantity
FROM dated_purchase_lines
GROUP BY hour_start, item
