-- Months of the financial year from 2024-04-01 that have tax rows.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31')
SELECT strftime(date, '%Y-%m') AS month, strftime(date_trunc('month', date), '%b %Y') AS label,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0)
          - coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS liability
FROM t GROUP BY 1, 2
