-- Tax and gross of billed purchases, exact, with 18% and CGST_SGST defaults.
SELECT id, coalesce(gst_type, 'CGST_SGST') AS gst_type, CAST(coalesce(gst_percentage, 18) AS DECIMAL(5,2)) AS gst_percentage,
       CAST(CAST(amount AS DECIMAL(30,2)) * coalesce(gst_percentage, 18) * 0.01 AS DECIMAL(38,6)) AS tax_amount,
       CAST(CAST(amount AS DECIMAL(30,2)) * (1 + coalesce(gst_percentage, 18) * 0.01) AS DECIMAL(38,6)) AS gross_amount
FROM billed_purchases
