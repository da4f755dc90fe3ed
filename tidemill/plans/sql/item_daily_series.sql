WITH daily AS (
    SELECT item, purchase_day, sum(quantity) AS total
    FROM dated_purchases
    WHERE item IS NOT NULL AND quantity IS NOT NULL
    GROUP BY item, purchase_day
), calendar AS (
    SELECT
        item,
        min(purchase_day) + unnest(range(max(purchase_day) - min(purchase_day) + 1))::INTEGER
            AS purchase_day
    FROM daily
    GROUP BY item
)
SELECT
    item,
    purchase_day,
    coalesce(total, 0)::BIGINT AS total_quantity,
    avg(total_quantity) OVER (PARTITION BY item ORDER BY purchase_day ROWS 6 PRECEDING) AS moving_mean,
    (sum(total_quantity) OVER (PARTITION BY item ORDER BY purchase_day))::BIGINT AS running_total
FROM calendar
LEFT JOIN daily USING (item, purchase_day)
