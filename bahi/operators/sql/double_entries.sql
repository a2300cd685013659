-- Rows equal in every column but id and created_at to a row of a smaller id.
SELECT * FROM (
  SELECT 'bills' AS table_name, id, min(id) OVER (PARTITION BY customer_name, customer_number, customer_address, shipping_address, date, amount, basic_amount, quantity, gst_type, gst_percentage, gst_amount, total_amount, paid_amount, payment_type, payment_subtype, payment_status, payment_date) AS original_id, total_amount AS amount FROM bills
  UNION ALL
  SELECT 'non_billed_sales' AS table_name, id, min(id) OVER (PARTITION BY customer_name, contact_number, item_details, quantity, amount, date, notes, payment_date, paid_amount, payment_type, payment_subtype, payment_status) AS original_id, amount AS amount FROM non_billed_sales
  UNION ALL
  SELECT 'billed_purchases' AS table_name, id, min(id) OVER (PARTITION BY vendor_name, amount, paid_amount, quantity, payment_type, payment_subtype, payment_status, gst_type, gst_percentage, date, description) AS original_id, amount AS amount FROM billed_purchases
  UNION ALL
  SELECT 'purchases' AS table_name, id, min(id) OVER (PARTITION BY vendor_name, amount, quantity, date, item_details, notes, paid_amount, payment_type, payment_subtype, payment_status) AS original_id, amount AS amount FROM purchases
  UNION ALL
  SELECT 'ledger_entries' AS table_name, id, min(id) OVER (PARTITION BY date, amount, description, transaction_type, reference_id, reference_type, payment_note, narration) AS original_id, amount AS amount FROM ledger_entries
  UNION ALL
  SELECT 'expenses' AS table_name, id, min(id) OVER (PARTITION BY expense_name, amount, category, date, gst) AS original_id, amount AS amount FROM expenses
  UNION ALL
  SELECT 'salary' AS table_name, id, min(id) OVER (PARTITION BY employee_name, amount, date) AS original_id, amount AS amount FROM salary
) WHERE id <> original_id
