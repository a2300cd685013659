-- Credit purchases of both purchase tables at pre-tax amounts.
SELECT 'billed_purchase' AS purchase_type, id, vendor_name, quantity, description AS details, date, amount,
       coalesce(paid_amount, 0) AS paid_amount, CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS balance,
       payment_status
FROM billed_purchases WHERE lower(payment_type) = 'credit'
UNION ALL
SELECT 'purchase', id, vendor_name, quantity, item_details, date, amount, coalesce(paid_amount, 0),
       CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(18,2)), payment_status
FROM purchases WHERE lower(payment_type) = 'credit'
