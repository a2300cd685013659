-- All-time total per category, spellings folded ignoring case and accents.
SELECT min(category) AS category, CAST(coalesce(sum(amount), 0) AS DECIMAL(18,2)) AS total
FROM expenses GROUP BY lower(strip_accents(category))
