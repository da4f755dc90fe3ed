SELECT
    purchased_at AS last_purchase_at,
    lead(purchased_at) OVER (ORDER BY purchased_at) AS next_purchase_at
FROM purchases
WHERE purchased_at IS NOT NULL
QUALIFY next_purchase_at > last_purchase_at + INTERVAL 1 HOUR
