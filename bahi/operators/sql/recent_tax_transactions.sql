-- The ten latest tax rows with their rate.
WITH t AS (SELECT DISTINCT * FROM tax_transactions ORDER BY date DESC, id DESC LIMIT 10)
SELECT t.id, t.transaction_type, t.reference_type, t.taxable_amount, t.tax_amount, t.date,
       r.name AS tax_name, r.rate AS tax_rate
FROM t LEFT JOIN tax_rates r ON r.id = t.tax_rate_id
