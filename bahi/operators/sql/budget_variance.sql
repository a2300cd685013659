-- Results of every financial year (from 1 April) against budget and forecast, per account.
WITH rows AS (
  SELECT year(date - INTERVAL 3 MONTH) AS y, 'Billed Sales' AS account, CAST(total_amount AS DECIMAL(38,6)) AS amount FROM bills
  UNION ALL SELECT year(date - INTERVAL 3 MONTH), 'Non-Billed Sales', amount FROM non_billed_sales
  UNION ALL SELECT year(date - INTERVAL 3 MONTH), 'Salary', amount FROM salary
  UNION ALL SELECT year(date - INTERVAL 3 MONTH), 'Purchases', CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01) FROM billed_purchases
),
spent AS (SELECT year(date - INTERVAL 3 MONTH) AS y, category, amount FROM expenses WHERE date IS NOT NULL),
plans AS (SELECT year AS y, account_name, amount, coalesce(version, 'Budget') AS version FROM budget WHERE coalesce(version, 'Budget') IN ('Budget', 'Forecast')),
years AS (SELECT y FROM rows WHERE y IS NOT NULL UNION SELECT y FROM spent UNION SELECT y FROM plans),
figures AS (
  SELECT y, account, round(coalesce(sum(amount), 0), 2) AS actual, 0 AS budgeted, 0 AS forecast FROM rows WHERE y IS NOT NULL GROUP BY y, account
  UNION ALL SELECT y, category, amount, 0, 0 FROM spent
  UNION ALL SELECT y, account_name, 0, CASE version WHEN 'Budget' THEN amount ELSE 0 END, CASE version WHEN 'Forecast' THEN amount ELSE 0 END FROM plans
  UNION ALL SELECT y, name, 0, 0, 0 FROM years CROSS JOIN (VALUES ('Billed Sales'), ('Non-Billed Sales'), ('Salary'), ('Purchases')) f(name)
)
SELECT CAST(y AS INTEGER) AS year, min(account) AS account, CAST(coalesce(sum(actual), 0) AS DECIMAL(18,2)) AS actual, CAST(sum(budgeted) AS DECIMAL(18,2)) AS budgeted,
       CAST(sum(forecast) AS DECIMAL(18,2)) AS forecast, CAST(coalesce(sum(actual), 0) - sum(budgeted) AS DECIMAL(18,2)) AS variance
FROM figures GROUP BY y, lower(strip_accents(account))
