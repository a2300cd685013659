-- Purchase return for March 2025.
SELECT id AS invoice_number, strftime(date, '%d-%m-%Y') AS invoice_date, vendor_name, '' AS vendor_gstin,
       amount AS taxable_value, gst_type || ' ' || CAST(gst_percentage AS VARCHAR) || '%' AS tax_description,
       gst_percentage AS tax_rate,
       CAST(CAST(amount AS DECIMAL(30,2)) * gst_percentage * 0.01 AS DECIMAL(38,6)) AS tax_amount,
       CAST(CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01) AS DECIMAL(38,6)) AS invoice_value
FROM billed_purchases WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'
