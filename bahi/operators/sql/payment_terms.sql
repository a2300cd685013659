-- Starting payment terms of every document.
WITH d AS (
  SELECT 'bill' AS kind, id, payment_type, payment_subtype FROM bills
  UNION ALL SELECT 'non_billed_sale', id, payment_type, payment_subtype FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id, payment_type, payment_subtype FROM billed_purchases
  UNION ALL SELECT 'purchase', id, payment_type, payment_subtype FROM purchases
)
SELECT kind, id, CASE WHEN payment_type = 'Credit' THEN 'Credit' ELSE 'Cash' END AS payment_type,
       CASE WHEN payment_type = 'Credit' THEN NULL WHEN payment_subtype IN ('Cash', 'Bank') THEN payment_subtype ELSE 'Cash' END AS payment_subtype,
       CASE WHEN payment_type = 'Credit' THEN 'Pending' ELSE 'Paid' END AS payment_status,
       CAST(0 AS DECIMAL(18,2)) AS paid_amount
FROM d
