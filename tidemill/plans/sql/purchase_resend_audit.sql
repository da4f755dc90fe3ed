SELECT
    purchase_id,
    count(*) AS copies,
    min(batch_no) AS first_batch_no,
    max(batch_no) AS last_batch_no,
    nullif(concat_ws(
        ',',
        if(count(DISTINCT [item]) > 1, 'item', NULL),
        if(count(DISTINCT [purchased_at]) > 1, 'purchased_at', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL)
    ), '') AS conflicting_fields
FROM purchases
WHERE purchase_id IS NOT NULL
GROUP BY purchase_id
HAVING copies > 1
