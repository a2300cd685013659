-- Top ten (goods code, rate) groups of the financial year from 2024-04-01.
WITH t AS (SELECT DISTINCT * FROM tax_transactions
           WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31' AND hsn_code IS NOT NULL)
SELECT t.hsn_code, r.rate AS tax_rate, CAST(coalesce(sum(t.taxable_amount), 0) AS DECIMAL(18,2)) AS total_taxable,
       CAST(coalesce(sum(t.tax_amount), 0) AS DECIMAL(18,2)) AS total_tax, count(*) AS transaction_count
FROM t LEFT JOIN tax_rates r ON r.id = t.tax_rate_id
GROUP BY t.hsn_code, r.rate
ORDER BY total_taxable DESC, t.hsn_code, r.rate NULLS FIRST LIMIT 10
