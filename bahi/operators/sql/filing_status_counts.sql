-- Status counts of filings wholly inside 2024-04-01 .. 2025-03-31.
SELECT count(*) FILTER (WHERE lower(status) = 'pending') AS pending,
       count(*) FILTER (WHERE lower(status) = 'filed') AS filed,
       count(*) FILTER (WHERE lower(status) = 'late filed') AS late_filed
FROM tax_filing WHERE period_start >= DATE '2024-04-01' AND period_end <= DATE '2025-03-31'
