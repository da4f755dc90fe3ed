SELECT
    local_day,
    timezone('Europe/Amsterdam', local_day::TIMESTAMP) AS day_start,
    timezone('Europe/Amsterdam', (local_day + 1)::TIMESTAMP) AS day_end,
    count(*) AS purchase_count,
    sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, timezone('Europe/Amsterdam', purchased_at)::DATE AS local_day FROM purchases)
WHERE local_day IS NOT NULL
GROUP BY local_day
