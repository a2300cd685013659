-- Distinct categories, spellings folded ignoring case and accents.
SELECT min(category) AS category FROM expenses GROUP BY lower(strip_accents(category))
