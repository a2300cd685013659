-- Count and outstanding total of the credit sales list.
WITH cs AS (
  SELECT coalesce(total_amount, basic_amount) - coalesce(paid_amount, 0) AS balance
  FROM bills WHERE lower(payment_type) = 'credit'
  UNION ALL
  SELECT amount - coalesce(paid_amount, 0) FROM non_billed_sales WHERE lower(payment_type) = 'credit'
)
SELECT count(*) AS credit_sales_count, CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) AS total_outstanding FROM cs
