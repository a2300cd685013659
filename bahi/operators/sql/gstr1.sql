-- Sales return for March 2025: each bill with each of its tax rows.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE reference_type = 'Bill')
SELECT b.id AS invoice_number, t.id AS tax_transaction_id, strftime(b.date, '%d-%m-%Y') AS invoice_date,
       b.customer_name, CASE WHEN upper(b.customer_number) LIKE '%GSTIN%' THEN b.customer_number ELSE '' END AS customer_gstin,
       b.basic_amount AS taxable_value, r.name AS tax_description, r.rate AS tax_rate,
       b.gst_amount AS tax_amount, b.total_amount AS invoice_value
FROM bills b LEFT JOIN t ON t.reference_id = b.id LEFT JOIN tax_rates r ON r.id = t.tax_rate_id
WHERE CAST(b.date AS DATE) BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
