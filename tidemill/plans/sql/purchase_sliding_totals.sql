SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, hour_start - to_hours(unnest(range(24))) AS window_start FROM dated_purchase_lines)
GROUP BY window_start
