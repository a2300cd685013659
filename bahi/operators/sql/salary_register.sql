-- Salary payments of 2024-04-01 .. 2025-03-31.
SELECT id, date, employee_name, amount FROM salary WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
