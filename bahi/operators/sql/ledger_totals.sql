-- Credits, debits and balance over the whole ledger.
SELECT CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'credit'), 0) AS DECIMAL(18,2)) AS total_credits,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'debit'), 0) AS DECIMAL(18,2)) AS total_debits,
       CAST(coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'credit'), 0)
            - coalesce(sum(amount) FILTER (WHERE lower(transaction_type) = 'debit'), 0) AS DECIMAL(18,2)) AS balance
FROM ledger_entries
