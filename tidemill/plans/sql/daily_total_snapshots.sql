SELECT d.batch_no, starting_day, count(*) AS purchase_count, sum(quantity)::BIGINT AS total_quantity
FROM (SELECT DISTINCT batch_no FROM purchases) d
JOIN dated_purchases p ON p.batch_no <= d.batch_no
GROUP BY d.batch_no, starting_day
