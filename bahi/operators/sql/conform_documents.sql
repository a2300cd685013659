-- The four document tables in one shape with defaults for missing terms and quantity.
WITH d AS (
  SELECT 'bill' AS kind, id, customer_name AS party_name, basic_amount AS amount, quantity, CAST(date AS DATE) AS doc_date,
         payment_type, payment_subtype, payment_status, paid_amount FROM bills
  UNION ALL SELECT 'non_billed_sale', id, customer_name, amount, quantity, date, payment_type, payment_subtype,
         payment_status, paid_amount FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id, vendor_name, amount, quantity, date, payment_type, payment_subtype,
         payment_status, paid_amount FROM billed_purchases
  UNION ALL SELECT 'purchase', id, vendor_name, amount, quantity, date, payment_type, payment_subtype,
         payment_status, paid_amount FROM purchases
)
SELECT kind, id, party_name, amount, coalesce(quantity, 1) AS quantity, doc_date,
       coalesce(payment_type, 'Cash') AS payment_type, coalesce(payment_subtype, 'Cash') AS payment_subtype,
       coalesce(payment_status, 'Paid') AS payment_status, paid_amount
FROM d
