-- Income statement lines of seven periods as of 2025-06-15; timestamps count up to a period's end at 00:00:00.
WITH periods(period_name, s, e) AS (VALUES
  ('today', DATE '2025-06-15', DATE '2025-06-15'), ('week', DATE '2025-06-09', DATE '2025-06-15'),
  ('month', DATE '2025-06-01', DATE '2025-06-15'), ('quarter', DATE '2025-04-01', DATE '2025-06-15'),
  ('year', DATE '2025-01-01', DATE '2025-06-15'), ('last_month', DATE '2025-05-01', DATE '2025-05-31'),
  ('2024-04-01_2025-03-31', DATE '2024-04-01', DATE '2025-03-31')),
rows AS (
  SELECT 'Revenue' AS line_type, 'Billed Sales' AS category, CAST(date AS TIMESTAMP) AS dated, CAST(total_amount AS DECIMAL(38,6)) AS amount FROM bills
  UNION ALL SELECT 'Revenue', 'Non-Billed Sales', date, amount FROM non_billed_sales
  UNION ALL SELECT 'Expenses', 'Salary', date, amount FROM salary
  UNION ALL SELECT 'Expenses', 'Purchases', date, CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01) FROM billed_purchases
),
fixed AS (
  SELECT period_name, s, e, l.line_type, l.category, coalesce(sum(amount), 0) AS amount
  FROM periods CROSS JOIN (VALUES ('Revenue', 'Billed Sales'), ('Revenue', 'Non-Billed Sales'), ('Expenses', 'Salary'), ('Expenses', 'Purchases')) l(line_type, category)
  LEFT JOIN rows r ON r.line_type = l.line_type AND r.category = l.category AND r.dated BETWEEN s AND e
  GROUP BY ALL
),
categories AS (
  SELECT period_name, s, e, 'Expenses' AS line_type, min(category) AS category, coalesce(sum(amount), 0) AS amount
  FROM periods JOIN expenses x ON x.date BETWEEN CAST(s AS TIMESTAMP) AND CAST(e AS TIMESTAMP)
  GROUP BY period_name, s, e, lower(strip_accents(category))
)
SELECT period_name, s AS period_start, e AS period_end, line_type, category, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount
FROM (SELECT * FROM fixed UNION ALL SELECT * FROM categories)
