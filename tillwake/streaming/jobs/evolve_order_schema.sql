SELECT id AS order_id, status, total_amount, _version,
       image ->> 'coupon_code' AS coupon_code, image ->> 'gift_note' AS gift_note
FROM logged_now
WHERE source_table = 'orders'
