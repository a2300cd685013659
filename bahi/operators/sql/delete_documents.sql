-- Ledger rows removed with the deleted documents: their own postings only.
WITH docs AS (
  SELECT 'bill' AS kind, id FROM bills UNION ALL SELECT 'non_billed_sale', id FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id FROM billed_purchases UNION ALL SELECT 'purchase', id FROM purchases
),
dels AS (
  SELECT DISTINCT c.kind, c.document_id FROM document_changes c
  JOIN docs d ON d.kind = c.kind AND d.id = c.document_id WHERE c.op = 'delete'
)
SELECT l.id, l.reference_type, l.reference_id FROM ledger_entries l
WHERE EXISTS (SELECT 1 FROM dels WHERE dels.kind = lower(l.reference_type) AND dels.document_id = l.reference_id)
