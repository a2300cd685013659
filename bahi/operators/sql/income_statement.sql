-- Income statement for 2024-04-01 .. 2025-03-31; timestamps count up to the end day at 00:00:00.
WITH fixed AS (
  SELECT
    (SELECT coalesce(sum(total_amount), 0) FROM bills
      WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31') AS billed,
    (SELECT coalesce(sum(amount), 0) FROM non_billed_sales
      WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31') AS non_billed,
    (SELECT coalesce(sum(amount), 0) FROM salary
      WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31') AS salary,
    (SELECT coalesce(sum(CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01)), 0)
      FROM billed_purchases WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31') AS purchases
),
cats AS (
  SELECT min(category) AS category, coalesce(sum(amount), 0) AS amount
  FROM expenses WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31'
  GROUP BY lower(strip_accents(category))
),
lines AS (
  SELECT 'Revenue' AS line_type, 'Billed Sales' AS category, CAST(billed AS DECIMAL(38,6)) AS amount FROM fixed
  UNION ALL SELECT 'Revenue', 'Non-Billed Sales', non_billed FROM fixed
  UNION ALL SELECT 'Expenses', category, amount FROM cats
  UNION ALL SELECT 'Expenses', 'Salary', salary FROM fixed
  UNION ALL SELECT 'Expenses', 'Purchases', purchases FROM fixed
),
totals AS (
  SELECT coalesce(sum(amount) FILTER (WHERE line_type = 'Revenue'), 0) AS rev,
         coalesce(sum(amount) FILTER (WHERE line_type = 'Expenses'), 0) AS exp
  FROM lines
)
SELECT line_type, category, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount FROM lines
UNION ALL SELECT 'Total', 'Total Revenue', CAST(round(rev, 2) AS DECIMAL(18,2)) FROM totals
UNION ALL SELECT 'Total', 'Total Expenses', CAST(round(exp, 2) AS DECIMAL(18,2)) FROM totals
UNION ALL SELECT 'Total', 'Net Income', CAST(round(rev - exp, 2) AS DECIMAL(18,2)) FROM totals
