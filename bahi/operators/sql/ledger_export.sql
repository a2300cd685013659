-- The whole ledger with formatted times and source labels.
SELECT id, strftime(date, '%Y-%m-%d %H:%M:%S') AS date_time, description, narration, amount, transaction_type,
       CASE WHEN reference_type IS NULL OR reference_id IS NULL THEN 'Manual Entry'
            ELSE CASE reference_type
                   WHEN 'purchase' THEN 'Purchase'
                   WHEN 'billed_purchase' THEN 'Billed Purchase'
                   WHEN 'non_billed_sale' THEN 'Non-billed Sale'
                   WHEN 'bill' THEN 'Bill'
                   WHEN 'bill_payment' THEN 'Bill Payment'
                   WHEN 'non_billed_payment' THEN 'Non-billed Sale Payment'
                   WHEN 'billed_purchase_payment' THEN 'Billed Purchase Payment'
                   WHEN 'purchase_payment' THEN 'Purchase Payment'
                   ELSE reference_type END || ' #' || CAST(reference_id AS VARCHAR) END AS source,
       strftime(created_at, '%Y-%m-%d %H:%M:%S') AS created_at
FROM ledger_entries
