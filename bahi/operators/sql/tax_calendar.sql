-- Twelve months of 2024, zero-filled.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'),
m AS (SELECT CAST(range AS INTEGER) AS month FROM range(1, 13)),
a AS (
  SELECT month(date) AS month,
         coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS c,
         coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS p
  FROM t GROUP BY 1
)
SELECT m.month, strftime(make_date(2024, m.month, 1), '%b') AS month_name,
       CAST(coalesce(a.c, 0) AS DECIMAL(18,2)) AS collected, CAST(coalesce(a.p, 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(a.c, 0) - coalesce(a.p, 0) AS DECIMAL(18,2)) AS liability
FROM m LEFT JOIN a ON a.month = m.month
