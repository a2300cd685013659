-- Balance sheet as of 2025-03-31; timestamps count up to 2025-03-31 00:00:00.
WITH f AS (
  SELECT
    (SELECT coalesce(sum(CASE WHEN lower(transaction_type) = 'credit' THEN amount
                              WHEN lower(transaction_type) = 'debit' THEN -amount END), 0)
       FROM ledger_entries WHERE date <= TIMESTAMP '2025-03-31') AS cash,
    (SELECT coalesce(sum(total_amount), 0) FROM bills
       WHERE lower(payment_status) = 'pending' AND date <= TIMESTAMP '2025-03-31') AS ar,
    (SELECT coalesce(sum(CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01)), 0)
       FROM billed_purchases WHERE lower(payment_type) = 'credit' AND lower(payment_status) = 'pending'
       AND date <= DATE '2025-03-31') AS ap,
    (SELECT coalesce(sum(total_amount), 0) FROM bills WHERE date <= TIMESTAMP '2025-03-31')
    + (SELECT coalesce(sum(amount), 0) FROM non_billed_sales WHERE date <= DATE '2025-03-31')
    - (SELECT coalesce(sum(amount), 0) FROM expenses WHERE date <= TIMESTAMP '2025-03-31')
    - (SELECT coalesce(sum(amount), 0) FROM salary WHERE date <= DATE '2025-03-31')
    - (SELECT coalesce(sum(CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01)), 0)
         FROM billed_purchases WHERE date <= DATE '2025-03-31')
    - (SELECT coalesce(sum(amount), 0) FROM purchases WHERE date <= DATE '2025-03-31') AS re
)
SELECT section, category, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount FROM (
  SELECT 'Current Assets' AS section, 'Cash and Bank Balances' AS category, CAST(cash AS DECIMAL(38,6)) AS amount FROM f
  UNION ALL SELECT 'Current Assets', 'Accounts Receivable', ar FROM f
  UNION ALL SELECT 'Current Assets', 'Inventory', 0 FROM f
  UNION ALL SELECT 'Current Liabilities', 'Accounts Payable', ap FROM f
  UNION ALL SELECT 'Equity', 'Retained Earnings', re FROM f
  UNION ALL SELECT 'Total', 'Total Assets', cash + ar FROM f
  UNION ALL SELECT 'Total', 'Total Liabilities', ap FROM f
  UNION ALL SELECT 'Total', 'Total Equity', re FROM f
  UNION ALL SELECT 'Total', 'Total Liabilities and Equity', ap + re FROM f
) t
