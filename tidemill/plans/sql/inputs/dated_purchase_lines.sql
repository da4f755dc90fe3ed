-- The purchase lines that have a time, each with its UTC hour, day and date.
SELECT
    *,
    timezone('UTC', date_trunc('hour', timezone('UTC', purchased_at))) AS hour_start,
    timezone('UTC', purchased_at)::DATE AS purchase_day,
    timezone('UTC', purchase_day::TIMESTAMP) AS starting_day
FROM parsed_purchases
WHERE purchased_at IS NOT NULL
