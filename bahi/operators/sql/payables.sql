-- Credit, Pending billed purchases at exact gross.
SELECT id, date, vendor_name,
       CAST(CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01) AS DECIMAL(38,6)) AS amount
FROM billed_purchases WHERE lower(payment_type) = 'credit' AND lower(payment_status) = 'pending'
