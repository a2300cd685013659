-- List position of every rate: declared type order, then rate, then id.
SELECT id, row_number() OVER (ORDER BY coalesce(nullif(list_position(['GST', 'IGST', 'CGST', 'SGST', 'Income Tax', 'Other'], type), 0), 7),
                                       rate NULLS FIRST, id) AS position
FROM tax_rates
