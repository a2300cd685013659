-- Sales of 2024-04-01 .. 2025-03-31, billed and non-billed.
SELECT 'Billed' AS sale_type, id, date, customer_name, total_amount AS amount, payment_status AS status
FROM bills WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31'
UNION ALL
SELECT 'Non-Billed', id, CAST(date AS TIMESTAMP), customer_name, amount, 'Paid'
FROM non_billed_sales WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'
