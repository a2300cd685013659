-- Per filing type for the financial year from 2024-04-01.
SELECT filing_type, count(*) AS total_filings,
       count(*) FILTER (WHERE lower(status) = 'pending') AS pending,
       count(*) FILTER (WHERE lower(status) = 'filed') AS filed,
       count(*) FILTER (WHERE lower(status) = 'late filed') AS late_filed,
       count(*) FILTER (WHERE lower(status) = 'under query') AS under_query,
       CAST(sum(net_payable) AS DECIMAL(18,2)) AS total_paid
FROM tax_filing WHERE period_start >= DATE '2024-04-01' AND period_end <= DATE '2025-03-31'
GROUP BY filing_type
