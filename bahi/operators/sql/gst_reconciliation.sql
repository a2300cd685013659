-- Per month: document GST against tax-fact GST.
WITH t AS (SELECT DISTINCT * FROM tax_transactions),
u AS (
  SELECT strftime(CAST(date AS DATE), '%Y-%m') AS month, CAST(gst_amount AS DECIMAL(38,6)) AS dc,
         CAST(NULL AS DECIMAL(38,6)) AS dp, CAST(NULL AS DECIMAL(38,6)) AS fc, CAST(NULL AS DECIMAL(38,6)) AS fp
  FROM bills WHERE date IS NOT NULL
  UNION ALL SELECT strftime(date, '%Y-%m'), NULL, CAST(amount AS DECIMAL(30,2)) * gst_percentage * 0.01, NULL, NULL
  FROM billed_purchases WHERE date IS NOT NULL
  UNION ALL SELECT strftime(date, '%Y-%m'), NULL, NULL,
         CASE WHEN lower(transaction_type) = 'collected' THEN tax_amount END,
         CASE WHEN lower(transaction_type) = 'paid' THEN tax_amount END
  FROM t WHERE date IS NOT NULL
),
a AS (SELECT month, round(coalesce(sum(dc), 0), 2) AS dc, round(coalesce(sum(dp), 0), 2) AS dp,
             round(coalesce(sum(fc), 0), 2) AS fc, round(coalesce(sum(fp), 0), 2) AS fp FROM u GROUP BY month)
SELECT month, CAST(dc AS DECIMAL(18,2)) AS doc_collected, CAST(fc AS DECIMAL(18,2)) AS fact_collected,
       CAST(dc - fc AS DECIMAL(18,2)) AS collected_diff, CAST(dp AS DECIMAL(18,2)) AS doc_paid,
       CAST(fp AS DECIMAL(18,2)) AS fact_paid, CAST(dp - fp AS DECIMAL(18,2)) AS paid_diff
FROM a
