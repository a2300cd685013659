-- Legacy bill totals rebuilt where missing or zero.
SELECT id,
       CASE WHEN (total_amount IS NULL OR total_amount = 0) AND basic_amount > 0
            THEN CAST(basic_amount + coalesce(gst_amount, 0) AS DECIMAL(18,2)) ELSE total_amount END AS total_amount,
       coalesce((total_amount IS NULL OR total_amount = 0) AND basic_amount > 0, false) AS backfilled
FROM bills
