-- Seven tables in their list order: date descending (NULL last), then id descending.
SELECT 'bills' AS table_name, id, CAST(date AS TIMESTAMP) AS listed_at, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position FROM bills
UNION ALL
SELECT 'non_billed_sales' AS table_name, id, CAST(date AS TIMESTAMP) AS listed_at, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position FROM non_billed_sales
UNION ALL
SELECT 'billed_purchases' AS table_name, id, CAST(date AS TIMESTAMP) AS listed_at, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position FROM billed_purchases
UNION ALL
SELECT 'purchases' AS table_name, id, CAST(date AS TIMESTAMP) AS listed_at, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position FROM purchases
UNION ALL
SELECT 'ledger_entries' AS table_name, id, CAST(date AS TIMESTAMP) AS listed_at, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position FROM ledger_entries
UNION ALL
SELECT 'expenses' AS table_name, id, CAST(date AS TIMESTAMP) AS listed_at, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position FROM expenses
UNION ALL
SELECT 'salary' AS table_name, id, CAST(date AS TIMESTAMP) AS listed_at, row_number() OVER (ORDER BY date DESC NULLS LAST, id DESC) AS position FROM salary
