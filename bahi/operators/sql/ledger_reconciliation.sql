-- Documents against their ledger postings.
WITH posted AS (
  SELECT reference_type AS kind, reference_id AS document_id, sum(amount) AS posted_amount, count(*) AS posting_count
  FROM ledger_entries
  WHERE reference_type IN ('bill', 'non_billed_sale', 'billed_purchase', 'purchase') AND reference_id IS NOT NULL
  GROUP BY 1, 2
),
docs AS (
  SELECT 'bill' AS kind, id AS document_id,
         CASE WHEN date IS NOT NULL THEN CASE WHEN (total_amount IS NULL OR total_amount = 0) AND basic_amount > 0
              THEN basic_amount + coalesce(gst_amount, 0) ELSE total_amount END END AS expected_amount
  FROM bills
  UNION ALL SELECT 'non_billed_sale', id, amount FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id,
         round(CAST(amount AS DECIMAL(30,2)) * (1 + coalesce(gst_percentage, 18) * 0.01), 2) FROM billed_purchases
  UNION ALL SELECT 'purchase', id, amount FROM purchases
),
both_sides AS (
  SELECT coalesce(d.kind, p.kind) AS kind, coalesce(d.document_id, p.document_id) AS document_id,
         d.document_id IS NOT NULL AS doc_exists, d.expected_amount, p.posted_amount, p.posting_count
  FROM docs d FULL OUTER JOIN posted p ON d.kind = p.kind AND d.document_id = p.document_id
)
SELECT kind, document_id,
       CASE WHEN NOT doc_exists THEN 'orphan_posting'
            WHEN coalesce(posting_count, 0) = 0 AND expected_amount IS NOT NULL THEN 'missing_posting'
            WHEN posting_count > 1 THEN 'duplicate_posting'
            WHEN posting_count = 1 AND expected_amount IS DISTINCT FROM posted_amount THEN 'amount_differs' END AS issue,
       CAST(expected_amount AS DECIMAL(18,2)) AS expected_amount, CAST(posted_amount AS DECIMAL(18,2)) AS posted_amount,
       coalesce(posting_count, 0) AS posting_count
FROM both_sides
WHERE CASE WHEN NOT doc_exists THEN 'orphan_posting'
            WHEN coalesce(posting_count, 0) = 0 AND expected_amount IS NOT NULL THEN 'missing_posting'
            WHEN posting_count > 1 THEN 'duplicate_posting'
            WHEN posting_count = 1 AND expected_amount IS DISTINCT FROM posted_amount THEN 'amount_differs' END IS NOT NULL
