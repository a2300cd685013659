-- Rates in force on 2025-06-15.
SELECT id, name, type, rate, hsn_code FROM tax_rates
WHERE is_active AND effective_from <= DATE '2025-06-15' AND (effective_to IS NULL OR effective_to >= DATE '2025-06-15')
