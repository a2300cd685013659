-- The ledger rebuilt from document postings, payment postings and the entries that stay, with a running balance.
WITH document_postings AS (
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
),
payment_postings AS (
  WITH p AS (SELECT DISTINCT id, kind, document_id, amount, paid_at FROM payments WHERE amount > 0),
  docs AS (
    SELECT 'bill' AS kind, id FROM bills UNION ALL SELECT 'non_billed_sale', id FROM non_billed_sales
    UNION ALL SELECT 'billed_purchase', id FROM billed_purchases UNION ALL SELECT 'purchase', id FROM purchases
  )
  SELECT p.id AS payment_id,
         CASE p.kind WHEN 'bill' THEN 'bill_payment' WHEN 'non_billed_sale' THEN 'non_billed_payment'
                     WHEN 'billed_purchase' THEN 'billed_purchase_payment' ELSE 'purchase_payment' END AS reference_type,
         p.document_id AS reference_id, p.paid_at AS date, p.amount,
         CASE WHEN p.kind IN ('bill', 'non_billed_sale') THEN 'credit' ELSE 'debit' END AS transaction_type,
         'Partial payment for ' || CASE p.kind WHEN 'bill' THEN 'bill' WHEN 'non_billed_sale' THEN 'non-billed sale'
                     WHEN 'billed_purchase' THEN 'billed purchase' ELSE 'non-billed purchase' END
           || ' #' || CAST(p.document_id AS VARCHAR) AS description
  FROM p WHERE EXISTS (SELECT 1 FROM docs d WHERE d.kind = p.kind AND d.id = p.document_id)
),
documents AS (
  SELECT 'bill_payment' AS payment_type, id FROM bills
  UNION ALL SELECT 'non_billed_payment', id FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase_payment', id FROM billed_purchases
  UNION ALL SELECT 'purchase_payment', id FROM purchases
),
entries AS (
  SELECT 'document' AS entry_source, reference_id AS source_id, reference_type, reference_id, date, amount, transaction_type, description
  FROM document_postings
  UNION ALL
  SELECT 'payment', payment_id, reference_type, reference_id, date, amount, transaction_type, description FROM payment_postings
  UNION ALL
  SELECT 'kept', id, reference_type, reference_id, date, amount, transaction_type, description FROM ledger_entries le
  WHERE NOT coalesce(reference_type IN ('bill', 'non_billed_sale', 'billed_purchase', 'purchase') AND reference_id IS NOT NULL, FALSE)
    AND NOT EXISTS (SELECT 1 FROM documents d WHERE d.payment_type = le.reference_type AND d.id = le.reference_id)
)
SELECT row_number() OVER o AS id, entry_source, source_id, reference_type, reference_id, date, amount, transaction_type, description,
       CAST(sum(CASE lower(transaction_type) WHEN 'credit' THEN amount WHEN 'debit' THEN -amount ELSE 0 END)
            OVER (o ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS balance
FROM entries
WINDOW o AS (ORDER BY date, entry_source, reference_type NULLS FIRST, source_id)
