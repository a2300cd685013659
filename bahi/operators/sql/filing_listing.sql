-- Filings by period end (newest first), declared type order, then id, with flags as of 2025-09-01.
SELECT id,
       row_number() OVER (ORDER BY period_end DESC NULLS LAST,
                          coalesce(nullif(list_position(['GST', 'Income Tax', 'TDS', 'Other'], filing_type), 0), 5), id) AS position,
       coalesce(lower(status) = 'pending' AND due_date < DATE '2025-09-01', false) AS is_overdue,
       coalesce(net_payable < 0, false) AS is_refundable
FROM tax_filing
