-- Data rows of the three March 2025 returns.
SELECT 'gstr1' AS return_name, count(*) AS rows_written
FROM bills b LEFT JOIN (SELECT DISTINCT * FROM tax_transactions WHERE reference_type = 'Bill') t ON t.reference_id = b.id
WHERE CAST(b.date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
UNION ALL
SELECT 'gstr2', count(*) FROM billed_purchases WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
UNION ALL
SELECT 'gstr3b', count(*) + 2 FROM (
  SELECT DISTINCT r.rate FROM (SELECT DISTINCT * FROM tax_transactions
    WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31') t LEFT JOIN tax_rates r ON r.id = t.tax_rate_id)
