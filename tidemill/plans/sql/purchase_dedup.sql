SELECT purchase_id, purchased_at, item, quantity, batch_no
FROM purchases
QUALIFY purchase_id IS NULL OR row_number() OVER (
    PARTITION BY purchase_id
    ORDER BY batch_no, purchased_at NULLS LAST, item NULLS LAST, quantity NULLS LAST
) = 1
