-- Inventory at cost on 2025-03-31, per item and in total.
WITH lots AS (SELECT * FROM stock_items WHERE date_added <= DATE '2025-03-31')
SELECT 'item' AS line, min(item_name) AS item_name, CAST(coalesce(sum(quantity), 0) AS BIGINT) AS quantity,
       CAST(coalesce(sum(quantity * CAST(rate AS DECIMAL(28,2))), 0) AS DECIMAL(38,2)) AS value
FROM lots GROUP BY lower(strip_accents(item_name))
UNION ALL
SELECT 'total', NULL, CAST(coalesce(sum(quantity), 0) AS BIGINT), CAST(coalesce(sum(quantity * CAST(rate AS DECIMAL(28,2))), 0) AS DECIMAL(38,2)) FROM lots
