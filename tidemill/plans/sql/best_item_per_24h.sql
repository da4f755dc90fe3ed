SELECT window_start, window_start + INTERVAL 24 HOURS AS window_end, item, total_quantity
FROM window_leaders
