-- Balance sheet at each 31 March from the close of the first financial year of the books
-- to the last close on or before the latest business date; timestamps count up to 00:00:00.
WITH days AS (
  SELECT CAST(date AS DATE) AS d FROM bills UNION ALL SELECT date FROM non_billed_sales
  UNION ALL SELECT date FROM billed_purchases UNION ALL SELECT date FROM purchases
  UNION ALL SELECT CAST(date AS DATE) FROM expenses UNION ALL SELECT date FROM salary
  UNION ALL SELECT CAST(date AS DATE) FROM ledger_entries
),
span AS (SELECT min(d) AS lo, max(d) AS hi FROM days WHERE d IS NOT NULL),
closes AS (
  SELECT CAST(c AS DATE) AS as_of FROM span, LATERAL (SELECT unnest(generate_series(
    make_date(year(lo) + CASE WHEN month(lo) >= 4 THEN 1 ELSE 0 END, 3, 31),
    make_date(year(hi) - CASE WHEN month(hi) >= 4 THEN 0 ELSE 1 END, 3, 31), INTERVAL 1 YEAR)) AS c)
),
f AS (
  SELECT c.as_of,
    (SELECT coalesce(sum(CASE WHEN lower(transaction_type) = 'credit' THEN amount
                              WHEN lower(transaction_type) = 'debit' THEN -amount END), 0)
       FROM ledger_entries WHERE date <= CAST(c.as_of AS TIMESTAMP)) AS cash,
    (SELECT coalesce(sum(total_amount), 0) FROM bills
       WHERE lower(payment_status) = 'pending' AND date <= CAST(c.as_of AS TIMESTAMP)) AS ar,
    (SELECT coalesce(sum(CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01)), 0)
       FROM billed_purchases WHERE lower(payment_type) = 'credit' AND lower(payment_status) = 'pending'
       AND date <= c.as_of) AS ap,
    (SELECT coalesce(sum(total_amount), 0) FROM bills WHERE date <= CAST(c.as_of AS TIMESTAMP))
    + (SELECT coalesce(sum(amount), 0) FROM non_billed_sales WHERE date <= c.as_of)
    - (SELECT coalesce(sum(amount), 0) FROM expenses WHERE date <= CAST(c.as_of AS TIMESTAMP))
    - (SELECT coalesce(sum(amount), 0) FROM salary WHERE date <= c.as_of)
    - (SELECT coalesce(sum(CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01)), 0)
         FROM billed_purchases WHERE date <= c.as_of)
    - (SELECT coalesce(sum(amount), 0) FROM purchases WHERE date <= c.as_of) AS re
  FROM closes c
)
SELECT as_of, section, category, CAST(round(amount, 2) AS DECIMAL(18,2)) AS amount FROM (
  SELECT as_of, 'Current Assets' AS section, 'Cash and Bank Balances' AS category, CAST(cash AS DECIMAL(38,6)) AS amount FROM f
  UNION ALL SELECT as_of, 'Current Assets', 'Accounts Receivable', ar FROM f
  UNION ALL SELECT as_of, 'Current Assets', 'Inventory', 0 FROM f
  UNION ALL SELECT as_of, 'Current Liabilities', 'Accounts Payable', ap FROM f
  UNION ALL SELECT as_of, 'Equity', 'Retained Earnings', re FROM f
  UNION ALL SELECT as_of, 'Total', 'Total Assets', cash + ar FROM f
  UNION ALL SELECT as_of, 'Total', 'Total Liabilities', ap FROM f
  UNION ALL SELECT as_of, 'Total', 'Total Equity', re FROM f
  UNION ALL SELECT as_of, 'Total', 'Total Liabilities and Equity', ap + re FROM f
) t
