-- One posting per document with the posting amount, business time and description.
WITH posts AS (
  SELECT 'bill' AS reference_type, id AS reference_id, date,
         CASE WHEN (total_amount IS NULL OR total_amount = 0) AND basic_amount > 0
              THEN basic_amount + coalesce(gst_amount, 0) ELSE total_amount END AS amount,
         'credit' AS transaction_type, 'Bill for ' || coalesce(customer_name, '') AS description
  FROM bills
  UNION ALL
  SELECT 'non_billed_sale', id,
         coalesce(CAST(date AS TIMESTAMP) + (created_at - date_trunc('day', created_at)), CAST(date AS TIMESTAMP)),
         amount, 'credit',
         'Sale to ' || coalesce(customer_name, '') || ': ' || coalesce(item_details, '') || ' (Qty: '
           || CAST(coalesce(quantity, 1) AS VARCHAR) || ')'
  FROM non_billed_sales
  UNION ALL
  SELECT 'billed_purchase', id,
         coalesce(CAST(date AS TIMESTAMP) + (created_at - date_trunc('day', created_at)), CAST(date AS TIMESTAMP)),
         round(CAST(amount AS DECIMAL(30,2)) * (1 + coalesce(gst_percentage, 18) * 0.01), 2), 'debit',
         'Purchase from ' || coalesce(vendor_name, '') || ': ' || coalesce(description, '') || ' (Qty: '
           || CAST(coalesce(quantity, 1) AS VARCHAR) || ')'
  FROM billed_purchases
  UNION ALL
  SELECT 'purchase', id,
         coalesce(CAST(date AS TIMESTAMP) + (created_at - date_trunc('day', created_at)), CAST(date AS TIMESTAMP)),
         amount, 'debit',
         'Purchase from ' || coalesce(vendor_name, '') || ': ' || coalesce(item_details, '') || ' (Qty: '
           || CAST(coalesce(quantity, 1) AS VARCHAR) || ')'
  FROM purchases
)
SELECT reference_type, reference_id, date, CAST(amount AS DECIMAL(18,2)) AS amount, transaction_type, description
FROM posts WHERE amount IS NOT NULL AND date IS NOT NULL
