SELECT line_id, purchase_id, purchased_at, item, quantity, purchase_day
FROM dated_purchase_lines
WHERE purchase_id IS NOT NULL AND item IS NOT NULL AND quantity IS NOT NULL
