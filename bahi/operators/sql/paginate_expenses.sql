-- Page 2 (size 10) of the expense search, newest first.
WITH s AS (
  SELECT id, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position, count(*) OVER () AS n
  FROM expenses
  WHERE lower(expense_name) LIKE '%bill%' AND category = 'Utilities'
    AND date >= TIMESTAMP '2025-01-01' AND date < TIMESTAMP '2026-01-01'
)
SELECT id, position, CAST(ceil(n / 10.0) AS BIGINT) AS page_count FROM s WHERE position BETWEEN 11 AND 20
