-- Rate references to rates that do not exist, set to NULL.
SELECT DISTINCT t.id,
       CASE WHEN t.tax_rate_id IS NULL OR t.tax_rate_id IN (SELECT id FROM tax_rates) THEN t.tax_rate_id END AS tax_rate_id,
       t.tax_rate_id IS NOT NULL AND t.tax_rate_id NOT IN (SELECT id FROM tax_rates) AS detached
FROM tax_transactions t
