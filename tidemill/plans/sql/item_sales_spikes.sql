SELECT
    item,
    hour_start,
    count(*) AS purchase_count,
    coalesce(sum(count(*)) OVER (
        PARTITION BY item
        ORDER BY hour_start
        RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 HOUR PRECEDING
    ), 0)::BIGINT AS previous_count
FROM dated_purchases
WHERE item IS NOT NULL
GROUP BY item, hour_start
QUALIFY purchase_count >= 5 AND 6 * purchase_count > previous_count
