-- Received quantity per item, names equal ignoring case and accents merged.
SELECT min(item_name) AS item_name, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM stock GROUP BY lower(strip_accents(item_name))
