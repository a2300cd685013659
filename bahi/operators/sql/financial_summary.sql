-- Dashboard figures for 2024-04-01 .. 2025-03-31.
WITH b AS (SELECT * FROM bills WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31'),
n AS (SELECT * FROM non_billed_sales WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'),
bp AS (SELECT *, CAST(amount AS DECIMAL(30,2)) * (1 + gst_percentage * 0.01) AS gross
       FROM billed_purchases WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'),
p AS (SELECT * FROM purchases WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'),
e AS (SELECT * FROM expenses WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31'),
s AS (SELECT * FROM salary WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31'),
f AS (
  SELECT
    (SELECT coalesce(sum(total_amount), 0) FROM b) + (SELECT coalesce(sum(amount), 0) FROM n) AS rev,
    (SELECT coalesce(sum(amount), 0) FROM e) AS exp,
    (SELECT coalesce(sum(gross), 0) FROM bp) + (SELECT coalesce(sum(amount), 0) FROM p) AS pur,
    (SELECT coalesce(sum(amount), 0) FROM s) AS sal,
    (SELECT coalesce(sum(total_amount), 0) FROM b WHERE lower(payment_status) = 'pending') AS ar,
    (SELECT coalesce(sum(gross), 0) FROM bp
      WHERE lower(payment_type) = 'credit' AND lower(payment_status) = 'pending') AS ap
)
SELECT CAST(round(rev, 2) AS DECIMAL(18,2)) AS total_revenue,
       CAST(round(exp, 2) AS DECIMAL(18,2)) AS total_expenses,
       CAST(round(pur, 2) AS DECIMAL(18,2)) AS total_purchases,
       CAST(round(sal, 2) AS DECIMAL(18,2)) AS total_salary,
       CAST(round(rev - exp - pur - sal, 2) AS DECIMAL(18,2)) AS net_profit,
       CAST(round(ar, 2) AS DECIMAL(18,2)) AS accounts_receivable,
       CAST(round(ap, 2) AS DECIMAL(18,2)) AS accounts_payable
FROM f
