-- Records of the sales register JSON for 2024-04-01 .. 2025-03-31.
SELECT (SELECT count(*) FROM bills WHERE date >= TIMESTAMP '2024-04-01' AND date <= TIMESTAMP '2025-03-31')
     + (SELECT count(*) FROM non_billed_sales WHERE date BETWEEN DATE '2024-04-01' AND DATE '2025-03-31') AS records_written
