-- Summary return for March 2025 per rate value, then TOTAL and NET TAX PAYABLE.
WITH t AS (SELECT DISTINCT * FROM tax_transactions WHERE date BETWEEN DATE '2025-03-01' AND DATE '2025-03-31'),
g AS (
  SELECT r.rate AS rate,
         coalesce(sum(t.taxable_amount) FILTER (WHERE lower(t.transaction_type) = 'collected'), 0) AS ot,
         coalesce(sum(t.tax_amount) FILTER (WHERE lower(t.transaction_type) = 'collected'), 0) AS ox,
         coalesce(sum(t.taxable_amount) FILTER (WHERE lower(t.transaction_type) = 'paid'), 0) AS it,
         coalesce(sum(t.tax_amount) FILTER (WHERE lower(t.transaction_type) = 'paid'), 0) AS ix
  FROM t LEFT JOIN tax_rates r ON r.id = t.tax_rate_id GROUP BY r.rate
),
tot AS (SELECT coalesce(sum(ot), 0) AS ot, coalesce(sum(ox), 0) AS ox, coalesce(sum(it), 0) AS it,
               coalesce(sum(ix), 0) AS ix FROM g)
SELECT CAST(rate AS VARCHAR) AS tax_rate, CAST(ot AS DECIMAL(18,2)) AS outward_taxable, CAST(ox AS DECIMAL(18,2)) AS outward_tax,
       CAST(it AS DECIMAL(18,2)) AS inward_taxable, CAST(ix AS DECIMAL(18,2)) AS inward_tax FROM g
UNION ALL SELECT 'TOTAL', CAST(ot AS DECIMAL(18,2)), CAST(ox AS DECIMAL(18,2)), CAST(it AS DECIMAL(18,2)),
                 CAST(ix AS DECIMAL(18,2)) FROM tot
UNION ALL SELECT 'NET TAX PAYABLE', NULL, CAST(ox - ix AS DECIMAL(18,2)), NULL, NULL FROM tot
