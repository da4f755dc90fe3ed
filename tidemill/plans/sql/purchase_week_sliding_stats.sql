SELECT
    window_start,
    window_start + INTERVAL 168 HOURS AS window_end,
    count(*) AS purchase_count,
    sum(quantity)::BIGINT AS total_quantity,
    min(quantity) AS min_quantity,
    max(quantity) AS max_quantity,
    avg(quantity) AS mean_quantity
FROM (SELECT *, hour_start - to_hours(unnest(range(168))) AS window_start FROM dated_purchases)
GROUP BY window_start
