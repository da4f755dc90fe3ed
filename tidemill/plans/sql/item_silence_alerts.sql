SELECT item, purchased_at AS last_purchase_at, purchased_at + INTERVAL 12 HOURS AS alert_at
FROM (SELECT DISTINCT item, purchased_at FROM purchases WHERE item IS NOT NULL AND purchased_at IS NOT NULL)
QUALIFY alert_at < coalesce(
    lead(purchased_at) OVER (PARTITION BY item ORDER BY purchased_at),
    max(purchased_at) OVER ()
)
