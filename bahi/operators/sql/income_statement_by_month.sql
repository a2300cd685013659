-- Income statement lines for every month from the earliest to the latest business date (whole days).
WITH arms AS (
  SELECT strftime(CAST(date AS DATE), '%Y-%m') AS month, 'billed' AS line, CAST(total_amount AS DECIMAL(38,6)) AS amt
  FROM bills WHERE date IS NOT NULL
  UNION ALL SELECT strftime(date, '%Y-%m'), 'non_billed', amount FROM non_billed_sales WHERE date IS NOT NULL
  UNION ALL SELECT strftime(date, '%Y-%m'), 'salary', amount FROM salary WHERE date IS NOT NULL
  UNION ALL SELECT strftime(date, '%Y-%m'), 'purchases', CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01)
  FROM billed_purchases WHERE date IS NOT NULL
),
ex AS (SELECT strftime(CAST(date AS DATE), '%Y-%m') AS month, category, amount FROM expenses WHERE date IS NOT NULL),
span AS (SELECT min(month) AS lo, max(month) AS hi FROM (SELECT month FROM arms UNION ALL SELECT month FROM ex)),
months AS (
  SELECT strftime(m, '%Y-%m') AS month FROM span,
  LATERAL (SELECT unnest(generate_series(CAST(lo || '-01' AS DATE), CAST(hi || '-01' AS DATE), INTERVAL 1 MONTH)) AS m)
),
fixed AS (
  SELECT m.month,
         coalesce(sum(a.amt) FILTER (WHERE a.line = 'billed'), 0) AS billed,
         coalesce(sum(a.amt) FILTER (WHERE a.line = 'non_billed'), 0) AS non_billed,
         coalesce(sum(a.amt) FILTER (WHERE a.line = 'salary'), 0) AS salary,
         coalesce(sum(a.amt) FILTER (WHERE a.line = 'purchases'), 0) AS purchases
  FROM months m LEFT JOIN arms a ON a.month = m.month GROUP BY m.month
),
cats AS (
  SELECT month, min(category) AS category, coalesce(sum(amount), 0) AS amount FROM ex
  GROUP BY month, lower(strip_accents(category))
),
lines AS (
  SELECT month, 'Revenue' AS line_type, 'Billed Sales' AS category, CAST(billed AS DECIMAL(38,6)) AS amount FROM fixed
  UNION ALL SELECT month, 'Revenue', 'Non-Billed Sales', non_billed FROM fixed
  UNION ALL SELECT month, 'Expenses', category, amount FROM cats
  UNION ALL SELECT month, 'Expenses', 'Salary', salary FROM fixed
  UNION ALL SELECT month, 'Expenses', 'Purchases', purchases FROM fixed
),
totals AS (
  SELECT month, coalesce(sum(amount) FILTER (WHERE line_type = 'Revenue'), 0) AS rev,
         coalesce(sum(amount) FILTER (WHERE line_type = 'Expenses'), 0) AS exp
  FROM lines GROUP BY month
)
SELECT month, line_type, category, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount FROM lines
UNION ALL SELECT month, 'Total', 'Total Revenue', CAST(round(rev, 2) AS DECIMAL(18,2)) FROM totals
UNION ALL SELECT month, 'Total', 'Total Expenses', CAST(round(exp, 2) AS DECIMAL(18,2)) FROM totals
UNION ALL SELECT month, 'Total', 'Net Income', CAST(round(rev - exp, 2) AS DECIMAL(18,2)) FROM totals
