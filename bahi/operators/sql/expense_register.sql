-- Expenses of 2024-04-01 .. 2025-03-31.
SELECT id, date, expense_name, amount, category FROM expenses
WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31'
