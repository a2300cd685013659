-- Tax per rate and financial year, per year, and over all years.
WITH t AS (
  SELECT x.*, r.id AS rid, r.name, r.rate, make_date(year(date - INTERVAL 3 MONTH), 4, 1) AS fy
  FROM (SELECT DISTINCT * FROM tax_transactions) x LEFT JOIN tax_rates r ON r.id = x.tax_rate_id
)
SELECT 'rate' AS level, fy AS fy_start, rid AS tax_rate_id, name AS tax_name, rate AS tax_rate,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(CASE lower(transaction_type) WHEN 'collected' THEN tax_amount WHEN 'paid' THEN -tax_amount END), 0) AS DECIMAL(18,2)) AS net,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'collected') AS collected_count,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'paid') AS paid_count
FROM t GROUP BY fy, rid, name, rate
UNION ALL
SELECT 'year', fy, NULL, NULL, NULL,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(CASE lower(transaction_type) WHEN 'collected' THEN tax_amount WHEN 'paid' THEN -tax_amount END), 0) AS DECIMAL(18,2)) AS net,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'collected') AS collected_count,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'paid') AS paid_count
FROM t GROUP BY fy
UNION ALL
SELECT 'all', NULL, NULL, NULL, NULL,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'collected'), 0) AS DECIMAL(18,2)) AS collected,
       CAST(coalesce(sum(tax_amount) FILTER (WHERE lower(transaction_type) = 'paid'), 0) AS DECIMAL(18,2)) AS paid,
       CAST(coalesce(sum(CASE lower(transaction_type) WHEN 'collected' THEN tax_amount WHEN 'paid' THEN -tax_amount END), 0) AS DECIMAL(18,2)) AS net,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'collected') AS collected_count,
       count(DISTINCT reference_id) FILTER (WHERE lower(transaction_type) = 'paid') AS paid_count
FROM t
