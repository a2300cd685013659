-- Tax fact position for 2025-03-01 .. 2025-03-31.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31')
SELECT CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0)
          - coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS liability,
       count(*) FILTER (WHERE lower(transaction_type) = 'collected') AS collected_count,
       count(*) FILTER (WHERE lower(transaction_type) = 'paid') AS paid_count
FROM t
