-- Open credit-purchase balances (pre-tax) per vendor by age on 2025-03-31.
WITH cp AS (
  SELECT vendor_name, date AS d, amount - coalesce(paid_amount, 0) AS balance FROM billed_purchases
  WHERE lower(payment_type) = 'credit'
  UNION ALL SELECT vendor_name, date, amount - coalesce(paid_amount, 0) FROM purchases WHERE lower(payment_type) = 'credit'
),
o AS (SELECT *, DATE '2025-03-31' - d AS age FROM cp WHERE balance > 0 AND d <= DATE '2025-03-31')
SELECT min(vendor_name) AS party, count(*) AS open_documents,
       CAST(coalesce(sum(balance) FILTER (WHERE age BETWEEN 0 AND 30), 0) AS DECIMAL(18,2)) AS d0_30,
       CAST(coalesce(sum(balance) FILTER (WHERE age BETWEEN 31 AND 60), 0) AS DECIMAL(18,2)) AS d31_60,
       CAST(coalesce(sum(balance) FILTER (WHERE age BETWEEN 61 AND 90), 0) AS DECIMAL(18,2)) AS d61_90,
       CAST(coalesce(sum(balance) FILTER (WHERE age >= 91), 0) AS DECIMAL(18,2)) AS over_90,
       CAST(sum(balance) AS DECIMAL(18,2)) AS outstanding
FROM o GROUP BY lower(strip_accents(vendor_name))
