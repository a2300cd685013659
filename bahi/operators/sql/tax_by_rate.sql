-- Per rate id for the financial year from 2024-04-01.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'),
j AS (SELECT t.*, r.id AS rid, r.name AS tax_name, r.rate AS tax_rate FROM t LEFT JOIN tax_rates r ON r.id = t.tax_rate_id)
SELECT rid AS tax_rate_id, tax_name, tax_rate,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0)
          - coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS net,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'collected') AS collected_count,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'paid') AS paid_count
FROM j GROUP BY rid, tax_name, tax_rate
