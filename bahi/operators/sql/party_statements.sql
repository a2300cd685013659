-- Credit documents and their payments per party in time order, with the balance after each.
WITH docs AS (
  SELECT 'receivable' AS side, customer_name AS name, 'bill' AS kind, id, date AS dated,
         coalesce(total_amount, basic_amount) - coalesce(paid_amount, 0) AS balance
  FROM bills WHERE lower(payment_type) = 'credit'
  UNION ALL SELECT 'receivable', customer_name, 'non_billed_sale', id, date, amount - coalesce(paid_amount, 0)
  FROM non_billed_sales WHERE lower(payment_type) = 'credit'
  UNION ALL SELECT 'payable', vendor_name, 'billed_purchase', id, date, amount - coalesce(paid_amount, 0)
  FROM billed_purchases WHERE lower(payment_type) = 'credit'
  UNION ALL SELECT 'payable', vendor_name, 'purchase', id, date, amount - coalesce(paid_amount, 0)
  FROM purchases WHERE lower(payment_type) = 'credit'
),
named AS (SELECT *, min(name) OVER (PARTITION BY side, lower(strip_accents(name))) AS party FROM docs),
entries AS (
  SELECT side, party, 'document' AS entry, kind, id AS document_id, CAST(NULL AS BIGINT) AS payment_id, CAST(dated AS TIMESTAMP) AS entry_time,
         coalesce(balance, 0) AS amount FROM named
  UNION ALL
  SELECT side, party, 'payment', n.kind, n.id, p.id, p.paid_at, -p.amount
  FROM (SELECT DISTINCT * FROM payments) p JOIN named n ON n.kind = p.kind AND n.id = p.document_id
)
SELECT side, party, entry, kind, document_id, payment_id, entry_time, CAST(amount AS DECIMAL(18,2)) AS amount,
       CAST(sum(amount) OVER (PARTITION BY side, party ORDER BY entry_time NULLS FIRST, entry, kind, document_id, payment_id
                              ROWS UNBOUNDED PRECEDING) AS DECIMAL(38,2)) AS balance
FROM entries
