-- Ledger movements of 2024-04-01 .. 2025-03-31.
SELECT id, date, amount, transaction_type, description, reference_type
FROM ledger_entries WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31'
