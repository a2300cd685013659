-- Pending filings due before 2025-09-01.
SELECT id, filing_type, period_start, period_end, due_date FROM tax_filing
WHERE lower(status) = 'pending' AND due_date < DATE '2025-09-01'
