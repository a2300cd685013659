-- Every filing against the distinct tax facts inside its period; due 20 days after the period's end.
WITH facts AS (SELECT DISTINCT * FROM tax_transactions),
sums AS (
  SELECT f.id, coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS c,
         coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS p
  FROM tax_filing f LEFT JOIN facts t ON t.date BETWEEN f.period_start AND f.period_end GROUP BY f.id
)
SELECT f.id, CAST(c AS DECIMAL(18,2)) AS fact_collected, CAST(c - coalesce(collected_amount, 0) AS DECIMAL(18,2)) AS collected_diff,
       CAST(p AS DECIMAL(18,2)) AS fact_paid, CAST(p - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS paid_diff,
       CAST(period_end + 20 AS DATE) AS expected_due_date, due_date IS DISTINCT FROM period_end + 20 AS due_date_differs,
       CAST(filing_date - due_date AS INTEGER) AS days_late
FROM tax_filing f JOIN sums USING (id)
