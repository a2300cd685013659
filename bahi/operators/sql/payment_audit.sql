-- Flags per distinct payment id.
WITH per_id AS (
  SELECT id, any_value(kind) AS kind, any_value(document_id) AS document_id, any_value(amount) AS amount,
         any_value(paid_at) AS paid_at, count(*) AS copies
  FROM payments GROUP BY id
),
docs AS (
  SELECT 'bill' AS kind, id, CAST(date AS DATE) AS d FROM bills
  UNION ALL SELECT 'non_billed_sale', id, date FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id, date FROM billed_purchases
  UNION ALL SELECT 'purchase', id, date FROM purchases
),
runs AS (
  SELECT *, max(paid_at) OVER (ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
  FROM per_id
)
SELECT r.id, r.kind, r.document_id, r.amount, r.paid_at, r.copies > 1 AS repeated,
       d.id IS NULL AS unknown_document, r.amount <= 0 AS non_positive,
       coalesce(CAST(r.paid_at AS DATE) < d.d, false) AS before_document,
       coalesce(r.max_before > r.paid_at, false) AS late_arrival
FROM runs r LEFT JOIN docs d ON d.kind = r.kind AND d.id = r.document_id
