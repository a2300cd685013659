-- Distinct items and the total quantity received.
SELECT count(DISTINCT lower(strip_accents(item_name))) AS distinct_items, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM stock
