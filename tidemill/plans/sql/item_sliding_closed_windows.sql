WITH watermarks AS (
    SELECT
        batch_no,
        max(max(purchased_at)) OVER (ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            - INTERVAL 1 HOUR AS watermark,
        max(max(purchased_at)) OVER () - INTERVAL 1 HOUR AS final_watermark
    FROM purchases
    GROUP BY batch_no
)
SELECT
    window_start,
    window_start + INTERVAL 24 HOURS AS window_end,
    item,
    sum(quantity)::BIGINT AS total_quantity
FROM (SELECT *, hour_start - to_hours(unnest(range(24))) AS window_start FROM dated_purchases)
JOIN watermarks USING (batch_no)
WHERE coalesce(window_end > watermark, true) AND window_end <= final_watermark
GROUP BY window_start, item
