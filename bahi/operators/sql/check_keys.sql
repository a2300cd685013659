-- Duplicate keys, repeated rate pairs and dangling rate references.
SELECT 'bills' AS table_name, 'duplicate_id' AS problem, CAST(id AS VARCHAR) AS key_value, count(*) AS row_count FROM bills GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'non_billed_sales', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM non_billed_sales GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'billed_purchases', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM billed_purchases GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'purchases', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM purchases GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'payments', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM payments GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'ledger_entries', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM ledger_entries GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'expenses', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM expenses GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'salary', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM salary GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tax_rates', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM tax_rates GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tax_transactions', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM tax_transactions GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'tax_filing', 'duplicate_id', CAST(id AS VARCHAR), count(*) FROM tax_filing GROUP BY id HAVING count(*) > 1
UNION ALL SELECT 'document_changes', 'duplicate_id', CAST(change_id AS VARCHAR), count(*) FROM document_changes GROUP BY change_id HAVING count(*) > 1
UNION ALL SELECT 'tax_rates', 'duplicate_name_type', min(name || '|' || type), count(*) FROM tax_rates
  GROUP BY lower(strip_accents(name)), lower(strip_accents(type)) HAVING count(*) > 1
UNION ALL SELECT 'tax_transactions', 'dangling_rate', CAST(tax_rate_id AS VARCHAR), count(*) FROM tax_transactions
  WHERE tax_rate_id IS NOT NULL AND tax_rate_id NOT IN (SELECT id FROM tax_rates) GROUP BY tax_rate_id
