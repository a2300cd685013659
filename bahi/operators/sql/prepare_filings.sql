-- Filings with amounts defaulted to zero and the net payable recomputed.
SELECT id, coalesce(collected_amount, 0) AS collected_amount, coalesce(paid_amount, 0) AS paid_amount,
       CAST(coalesce(collected_amount, 0) - coalesce(paid_amount, 0) AS DECIMAL(18,2)) AS net_payable,
       coalesce(net_payable <> coalesce(collected_amount, 0) - coalesce(paid_amount, 0), true) AS net_changed,
       filing_date
FROM tax_filing
