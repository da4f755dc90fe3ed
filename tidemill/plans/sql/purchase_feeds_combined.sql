SELECT
    starting_day,
    item,
    (sum(quantity) FILTER (feed = 'files'))::BIGINT AS file_quantity,
    (sum(quantity) FILTER (feed = 'lines'))::BIGINT AS line_quantity,
    sum(quantity)::BIGINT AS total_quantity
FROM (
    SELECT starting_day, item, quantity, 'files' AS feed FROM dated_purchases
    UNION ALL
    SELECT starting_day, item, quantity, 'lines' AS feed FROM dated_purchase_lines
)
GROUP BY starting_day, item
