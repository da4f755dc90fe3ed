WITH deliveries AS (
    SELECT
        batch_no,
        item,
        max(max(purchased_at)) OVER (
            PARTITION BY item ORDER BY batch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS latest_before
    FROM dated_purchases
    GROUP BY batch_no, item
)
SELECT
    batch_no,
    item,
    (sum(count(*)) OVER so_far)::BIGINT AS purchase_count,
    (sum(sum(quantity)) OVER so_far)::BIGINT AS total_quantity,
    max(max(purchased_at)) OVER so_far AS latest_time,
    (sum(count(*) FILTER (purchased_at < latest_before)) OVER so_far)::BIGINT AS out_of_order
FROM dated_purchases
JOIN deliveries USING (batch_no, item)
GROUP BY batch_no, item
WINDOW so_far AS (PARTITION BY item ORDER BY batch_no)
