-- Outstanding credit balance per customer and vendor, spellings folded ignoring case and accents.
WITH rows AS (
  SELECT 'receivable' AS side, customer_name AS party,
         coalesce(total_amount, basic_amount) - coalesce(paid_amount, 0) AS balance
  FROM bills WHERE lower(payment_type) = 'credit'
  UNION ALL SELECT 'receivable', customer_name, amount - coalesce(paid_amount, 0)
  FROM non_billed_sales WHERE lower(payment_type) = 'credit'
  UNION ALL SELECT 'payable', vendor_name, amount - coalesce(paid_amount, 0)
  FROM billed_purchases WHERE lower(payment_type) = 'credit'
  UNION ALL SELECT 'payable', vendor_name, amount - coalesce(paid_amount, 0)
  FROM purchases WHERE lower(payment_type) = 'credit'
)
SELECT side, min(party) AS party, count(*) AS document_count,
       count(*) FILTER (WHERE balance > 0) AS open_count,
       CAST(coalesce(sum(balance), 0) AS DECIMAL(18,2)) AS outstanding
FROM rows GROUP BY side, lower(strip_accents(party))
