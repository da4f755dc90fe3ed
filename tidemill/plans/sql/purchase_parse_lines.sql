SELECT line_id, purchase_id, purchased_at, item, quantity
FROM parsed_purchases
