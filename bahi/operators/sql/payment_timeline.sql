-- Paid amount after each payment, by the literal one-payment-at-a-time fold p = least(T, p + x).
WITH RECURSIVE p AS (SELECT DISTINCT id, kind, document_id, amount, paid_at FROM payments),
docs AS (
  SELECT 'bill' AS kind, id, total_amount AS t, paid_amount AS p0 FROM bills
  UNION ALL SELECT 'non_billed_sale', id, amount, paid_amount FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id, amount, paid_amount FROM billed_purchases
  UNION ALL SELECT 'purchase', id, amount, paid_amount FROM purchases
),
seq AS (
  SELECT p.kind, p.document_id, p.id AS payment_id, p.paid_at, p.amount,
         row_number() OVER (PARTITION BY p.kind, p.document_id ORDER BY p.paid_at, p.id) AS rn,
         CAST(coalesce(d.t, 0) AS DECIMAL(38,2)) AS t, CAST(coalesce(d.p0, 0) AS DECIMAL(38,2)) AS p0
  FROM p JOIN docs d ON d.kind = p.kind AND d.id = p.document_id
),
fold(kind, document_id, rn, paid, t) AS (
  SELECT kind, document_id, 0, max(p0), max(t) FROM seq GROUP BY kind, document_id
  UNION ALL
  SELECT f.kind, f.document_id, f.rn + 1, CAST(least(f.t, f.paid + s.amount) AS DECIMAL(38,2)), f.t
  FROM fold f JOIN seq s ON s.kind = f.kind AND s.document_id = f.document_id AND s.rn = f.rn + 1
)
SELECT s.kind, s.document_id, s.payment_id, s.paid_at, s.amount, CAST(f.paid AS DECIMAL(18,2)) AS paid_after,
       CASE WHEN f.paid >= f.t THEN 'Paid' WHEN f.paid > 0 THEN 'Partially Paid' ELSE 'Pending' END AS payment_status,
       CASE WHEN f.paid >= f.t THEN 'Cash' ELSE 'Credit' END AS payment_type
FROM seq s JOIN fold f ON f.kind = s.kind AND f.document_id = s.document_id AND f.rn = s.rn
