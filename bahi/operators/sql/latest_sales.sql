-- The five highest ids of each sales table.
SELECT * FROM (SELECT 'bill' AS kind, id, payment_type, payment_status FROM bills ORDER BY id DESC LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'non_billed_sale', id, payment_type, payment_status FROM non_billed_sales ORDER BY id DESC LIMIT 5)
