-- Rows read, accepted and rejected per book table; documents are rejected by the validation rules.
WITH rejected AS (
  SELECT 'bills' AS t, count(*) AS n FROM bills
  WHERE basic_amount IS NULL OR date IS NULL OR quantity < 1 OR basic_amount < 0
     OR gst_percentage < 0 OR gst_percentage > 100
     OR (payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid'))
  UNION ALL SELECT 'non_billed_sales', count(*) FROM non_billed_sales
  WHERE customer_name IS NULL OR regexp_matches(customer_name, '^\s*$') OR amount IS NULL OR date IS NULL OR quantity < 1 OR amount < 0
     OR (payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid'))
  UNION ALL SELECT 'billed_purchases', count(*) FROM billed_purchases
  WHERE vendor_name IS NULL OR regexp_matches(vendor_name, '^\s*$') OR amount IS NULL OR date IS NULL OR quantity < 1 OR amount < 0
     OR gst_percentage < 0 OR gst_percentage > 100
     OR (payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid'))
  UNION ALL SELECT 'purchases', count(*) FROM purchases
  WHERE vendor_name IS NULL OR regexp_matches(vendor_name, '^\s*$') OR amount IS NULL OR date IS NULL
     OR item_details IS NULL OR regexp_matches(item_details, '^\s*$') OR quantity < 1 OR amount < 0
     OR (payment_status IS NOT NULL AND payment_status NOT IN ('Pending', 'Partially Paid', 'Paid'))
),
reads AS (
  SELECT 'bills' AS t, count(*) AS n FROM bills UNION ALL SELECT 'non_billed_sales', count(*) FROM non_billed_sales
  UNION ALL SELECT 'billed_purchases', count(*) FROM billed_purchases UNION ALL SELECT 'purchases', count(*) FROM purchases
  UNION ALL SELECT 'payments', count(*) FROM payments UNION ALL SELECT 'ledger_entries', count(*) FROM ledger_entries
  UNION ALL SELECT 'expenses', count(*) FROM expenses UNION ALL SELECT 'salary', count(*) FROM salary
  UNION ALL SELECT 'tax_rates', count(*) FROM tax_rates UNION ALL SELECT 'tax_transactions', count(*) FROM tax_transactions
  UNION ALL SELECT 'tax_filing', count(*) FROM tax_filing UNION ALL SELECT 'document_changes', count(*) FROM document_changes
)
SELECT r.t AS table_name, r.n AS rows_read, r.n - coalesce(j.n, 0) AS rows_accepted, coalesce(j.n, 0) AS rows_rejected
FROM reads r LEFT JOIN rejected j ON j.t = r.t
