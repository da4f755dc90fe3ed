-- The best-selling item of every 24 hours that start on a full hour.
SELECT hour_start - to_hours(back) AS window_start, item, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, unnest(range(24)) AS back FROM dated_purchases)
WHERE item IS NOT NULL AND quantity IS NOT NULL
GROUP BY window_start, item
QUALIFY row_number() OVER (PARTITION BY window_start ORDER BY total_quantity DESC, item) = 1
