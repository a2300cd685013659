-- Credit sales of both sales tables with true balances.
SELECT 'bill' AS sale_type, id, customer_name, date,
       coalesce(total_amount, basic_amount) AS amount, coalesce(paid_amount, 0) AS paid_amount,
       CAST(coalesce(total_amount, basic_amount) - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS balance,
       payment_status
FROM bills WHERE lower(payment_type) = 'credit'
UNION ALL
SELECT 'non_billed', id, customer_name, CAST(date AS TIMESTAMP), amount, coalesce(paid_amount, 0),
       CAST(amount - coalesce(paid_amount, 0) AS DECIMAL(18,2)), payment_status
FROM non_billed_sales WHERE lower(payment_type) = 'credit'
