-- Existing rates plus the seven defaults whose name and type are missing.
WITH defaults(ord, name, type, rate) AS (
  VALUES (0, 'GST 5%', 'GST', 5.00), (1, 'GST 12%', 'GST', 12.00), (2, 'GST 18%', 'GST', 18.00),
         (3, 'GST 28%', 'GST', 28.00), (4, 'CGST 9%', 'CGST', 9.00), (5, 'SGST 9%', 'SGST', 9.00),
         (6, 'IGST 18%', 'IGST', 18.00)
),
missing AS (
  SELECT * FROM defaults d WHERE NOT EXISTS (
    SELECT 1 FROM tax_rates r WHERE lower(strip_accents(r.name)) = lower(strip_accents(d.name))
      AND lower(strip_accents(r.type)) = lower(strip_accents(d.type)))
)
SELECT id, name, type, rate, is_active, effective_from, false AS seeded FROM tax_rates
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM tax_rates) + row_number() OVER (ORDER BY ord), name, type,
       CAST(rate AS DECIMAL(10,2)), true, DATE '2025-01-01', true
FROM missing
