-- Expense totals as of 2025-06-15, with the month-on-month change rounded half-even in exact cents.
WITH f AS (
  SELECT coalesce(sum(amount) FILTER (WHERE date >= TIMESTAMP '2025-06-01' AND date <= TIMESTAMP '2025-06-30'), 0) AS cur,
         coalesce(sum(amount) FILTER (WHERE date >= TIMESTAMP '2025-05-01' AND date <= TIMESTAMP '2025-05-31'), 0) AS prev,
         coalesce(sum(amount) FILTER (WHERE date >= TIMESTAMP '2025-01-01'), 0) AS ytd
  FROM expenses
),
c AS (
  SELECT *, CAST((cur - prev) * 100 AS HUGEINT) * 10000 AS n, CAST(prev * 100 AS HUGEINT) AS d FROM f
),
q AS (
  SELECT *, CASE WHEN d > 0 THEN
      CASE WHEN n >= 0 THEN
        (n // d) + CASE WHEN 2 * (n % d) > d OR (2 * (n % d) = d AND (n // d) % 2 = 1) THEN 1 ELSE 0 END
      ELSE
        -((-n) // d) - CASE WHEN 2 * ((-n) % d) > d OR (2 * ((-n) % d) = d AND ((-n) // d) % 2 = 1) THEN 1 ELSE 0 END
      END ELSE 0 END AS hundredths
  FROM c
)
SELECT CAST(cur AS DECIMAL(18,2)) AS current_month, CAST(prev AS DECIMAL(18,2)) AS previous_month,
       CAST(ytd AS DECIMAL(18,2)) AS year_to_date, CAST(CAST(hundredths AS DECIMAL(38,0)) * 0.01 AS DECIMAL(18,2)) AS change_pct,
       CASE WHEN hundredths > 0 THEN 'increase' WHEN hundredths < 0 THEN 'decrease' ELSE 'no change' END AS direction
FROM q
