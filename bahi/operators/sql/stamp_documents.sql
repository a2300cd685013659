-- Business timestamps of date-only documents.
WITH d AS (
  SELECT 'non_billed_sale' AS kind, id, date, created_at FROM non_billed_sales
  UNION ALL SELECT 'billed_purchase', id, date, created_at FROM billed_purchases
  UNION ALL SELECT 'purchase', id, date, created_at FROM purchases
)
SELECT kind, id, coalesce(CAST(date AS TIMESTAMP) + (created_at - date_trunc('day', created_at)), CAST(date AS TIMESTAMP)) AS doc_time,
       coalesce(CAST(created_at AS DATE) > date, false) AS entered_late
FROM d
