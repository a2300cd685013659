-- Latest update per existing document (or deletion), repriced.
WITH c AS (SELECT DISTINCT * FROM document_changes),
docs AS (
  SELECT 'bill' AS kind, id FROM bills UNION ALL SELECT 'non_billed_sale', id FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id FROM billed_purchases UNION ALL SELECT 'purchase', id FROM purchases
),
known AS (SELECT c.* FROM c JOIN docs d ON d.kind = c.kind AND d.id = c.document_id),
flags AS (SELECT kind, document_id, bool_or(op = 'delete') AS deleted FROM known GROUP BY kind, document_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY kind, document_id ORDER BY changed_at DESC, change_id DESC) AS rn
  FROM known WHERE op = 'update'
),
latest AS (SELECT * FROM ranked WHERE rn = 1)
SELECT f.kind, f.document_id, f.deleted,
       CASE WHEN NOT f.deleted THEN l.party_name END AS party_name,
       CASE WHEN NOT f.deleted THEN l.amount END AS amount,
       CASE WHEN NOT f.deleted THEN l.quantity END AS quantity,
       CASE WHEN NOT f.deleted AND f.kind IN ('bill', 'billed_purchase') THEN l.gst_percentage END AS gst_percentage,
       CASE WHEN NOT f.deleted THEN CAST(
         CASE WHEN f.kind = 'bill' THEN l.amount + CASE WHEN l.gst_percentage > 0
                THEN round(CAST(l.amount AS DECIMAL(30,2)) * l.gst_percentage * 0.01, 2) ELSE 0 END
              ELSE l.amount END AS DECIMAL(18,2)) END AS total_amount,
       CASE WHEN NOT f.deleted THEN CASE WHEN l.payment_type = 'Credit' THEN 'Credit' ELSE 'Cash' END END AS payment_type,
       CASE WHEN NOT f.deleted THEN CASE WHEN l.payment_type = 'Credit' THEN 'Pending' ELSE 'Paid' END END AS payment_status,
       CASE WHEN NOT f.deleted THEN l.doc_date END AS doc_date,
       CASE WHEN NOT f.deleted THEN l.details END AS details
FROM flags f LEFT JOIN latest l ON l.kind = f.kind AND l.document_id = f.document_id
