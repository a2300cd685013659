-- The filing table after the batch: every filing normalised, plus the generated May 2025 GST filing.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'),
a AS (SELECT coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS c,
             coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS p FROM t)
SELECT id, filing_type, period_start, period_end, due_date, filing_date, status,
       coalesce(collected_amount, 0) AS collected_amount, coalesce(paid_amount, 0) AS paid_amount,
       CAST(coalesce(collected_amount, 0) - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS net_payable,
       reference_number, notes, created_at, updated_at
FROM tax_filing
UNION ALL
SELECT (SELECT max(id) FROM tax_filing) + 1, 'GST', DATE '2025-05-01', DATE '2025-05-31', DATE '2025-06-20', NULL, 'Pending',
       CAST(c AS DECIMAL(18,2)), CAST(p AS DECIMAL(18,2)), CAST(c - p AS DECIMAL(18,2)), NULL, NULL, NULL, NULL
FROM a
