-- GST from the documents, 2024-04-01 .. 2025-03-31.
WITH f AS (
  SELECT (SELECT coalesce(sum(gst_amount), 0) FROM bills
           WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31') AS c,
         (SELECT coalesce(sum(CAST(amount AS DECIMAL(30,2)) * gst_percentage * 0.01), 0) FROM billed_purchases
           WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31') AS p
)
SELECT 'GST Collected' AS category, CAST(round(c, 2) AS DECIMAL(18,2)) AS amount FROM f
UNION ALL SELECT 'GST Paid (Input Tax Credit)', CAST(round(p, 2) AS DECIMAL(18,2)) FROM f
UNION ALL SELECT 'Net GST Payable', CAST(round(c - p, 2) AS DECIMAL(18,2)) FROM f
