-- Rows of the income statement download for 2024-04-01 .. 2025-03-31: the seven fixed lines
-- plus one line per expense category group of the period.
SELECT 'income_statement' AS report_name,
       7 + (SELECT count(*) FROM (SELECT DISTINCT lower(strip_accents(category)) FROM expenses
                                 WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31')) AS rows_written
