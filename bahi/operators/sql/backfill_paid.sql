-- Missing paid amounts filled from status and settlement amount.
WITH d AS (
  SELECT 'bill' AS kind, id, paid_amount, payment_status, total_amount AS t FROM bills
  UNION ALL SELECT 'non_billed_sale', id, paid_amount, payment_status, amount FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id, paid_amount, payment_status, amount FROM billed_purchases
  UNION ALL SELECT 'purchase', id, paid_amount, payment_status, amount FROM purchases
)
SELECT kind, id,
       CAST(CASE WHEN paid_amount IS NOT NULL THEN paid_amount
                 WHEN lower(payment_status) = 'paid' THEN coalesce(t, 0) ELSE 0 END AS DECIMAL(18,2)) AS paid_amount,
       paid_amount IS NULL AS backfilled
FROM d
