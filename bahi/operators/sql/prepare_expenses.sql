-- Missing GST at 18% and missing dates at the run date 2025-06-15.
SELECT id, amount, CAST(coalesce(gst, round(CAST(amount AS DECIMAL(30,2)) * 0.18, 2)) AS DECIMAL(18,2)) AS gst,
       coalesce(date, TIMESTAMP '2025-06-15 00:00:00') AS date
FROM expenses
