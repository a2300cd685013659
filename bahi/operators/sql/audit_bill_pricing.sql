-- Bills repriced at their rate (NULL rate as 0%), compared with the stored tax and total.
WITH p AS (
  SELECT id, gst_amount AS g0, total_amount AS t0, basic_amount,
         CASE WHEN basic_amount IS NULL THEN NULL
              WHEN coalesce(gst_percentage, 0) > 0 THEN round(CAST(basic_amount AS DECIMAL(30,2)) * gst_percentage * 0.01, 2)
              ELSE 0 END AS g
  FROM bills
)
SELECT id, CAST(g AS DECIMAL(18,2)) AS gst_amount, CAST(basic_amount + g AS DECIMAL(18,2)) AS total_amount,
       coalesce(g0 = g AND t0 = basic_amount + g, false) AS matches_stored
FROM p
