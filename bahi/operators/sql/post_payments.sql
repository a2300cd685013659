-- One posting per distinct positive payment on an existing document.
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
