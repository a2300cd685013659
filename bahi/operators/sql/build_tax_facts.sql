-- Tax rows of documents and expenses, with the first rate in force on their day.
WITH f AS (
  SELECT 'Collected' AS transaction_type, 'Bill' AS reference_type, id AS reference_id, coalesce(basic_amount, 0) AS taxable_amount,
         gst_amount AS tax_amount, CAST(date AS DATE) AS date, gst_percentage AS pct,
         CASE WHEN upper(trim(gst_type)) = 'IGST' THEN 'IGST' ELSE 'GST' END AS rate_type
  FROM bills
  UNION ALL
  SELECT 'Paid', 'Purchase', id, coalesce(amount, 0), round(CAST(amount AS DECIMAL(30,2)) * gst_percentage * 0.01, 2), date,
         gst_percentage, CASE WHEN upper(trim(gst_type)) = 'IGST' THEN 'IGST' ELSE 'GST' END
  FROM billed_purchases
  UNION ALL SELECT 'Paid', 'Expense', id, coalesce(amount, 0), gst, CAST(date AS DATE), NULL, NULL FROM expenses
),
r AS (
  SELECT f.*, (SELECT min(t.id) FROM tax_rates t WHERE t.is_active AND t.rate = f.pct AND t.type = f.rate_type
                 AND t.effective_from <= f.date AND coalesce(t.effective_to >= f.date, true)) AS tax_rate_id
  FROM f WHERE date IS NOT NULL AND tax_amount IS NOT NULL
)
SELECT transaction_type, reference_type, reference_id, tax_rate_id, taxable_amount, tax_amount, t.hsn_code, r.date
FROM r LEFT JOIN tax_rates t ON t.id = r.tax_rate_id
