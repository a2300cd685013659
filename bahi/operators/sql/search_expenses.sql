-- Expenses of 2025 named like 'bill' in category Utilities.
SELECT id, date, expense_name, category, amount FROM expenses
WHERE lower(expense_name) LIKE '%bill%' AND category = 'Utilities'
  AND date >= TIMESTAMP '2025-01-01' AND date < TIMESTAMP '2026-01-01'
