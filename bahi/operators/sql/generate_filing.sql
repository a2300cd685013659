-- A Pending GST filing for May 2025 (the month before 2025-06-15), due 20 days after its end.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE date BETWEEN DATE '2025-05-01' AND DATE '2025-05-31'),
a AS (SELECT coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS c,
             coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS p FROM t)
SELECT 'GST' AS filing_type, DATE '2025-05-01' AS period_start, DATE '2025-05-31' AS period_end,
       DATE '2025-06-20' AS due_date, 'Pending' AS status, CAST(c AS DECIMAL(18,2)) AS collected_amount,
       CAST(p AS DECIMAL(18,2)) AS paid_amount, CAST(c - p AS DECIMAL(18,2)) AS net_payable
FROM a
