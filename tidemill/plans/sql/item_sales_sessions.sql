WITH gaps AS (
    SELECT
        *,
        purchased_at - INTERVAL 30 MINUTES > lag(purchased_at) OVER (PARTITION BY item ORDER BY purchased_at)
            AS follows_pause
    FROM purchases
    WHERE purchased_at IS NOT NULL AND item IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (follows_pause) OVER (PARTITION BY item ORDER BY purchased_at) AS session
    FROM gaps
)
SELECT
    item,
    min(purchased_at) AS session_start,
    max(purchased_at) + INTERVAL 30 MINUTES AS session_end,
    count(*) AS purchase_count,
    sum(quantity)::BIGINT AS total_quantity
FROM numbered
GROUP BY item, session
