SELECT
    purchase_day,
    item,
    count(*) AS purchase_count,
    sum(quantity)::BIGINT AS total_quantity,
    min(batch_no) AS first_batch_no,
    max(batch_no) AS last_batch_no
FROM dated_purchases
GROUP BY purchase_day, item
