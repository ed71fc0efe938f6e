-- Distinct codes sold against codes with cost rows.
, s AS (SELECT option_code, count(*) AS lines FROM option_sales WHERE option_code IS NOT NULL GROUP BY 1),
c AS (SELECT DISTINCT option_code FROM option_costs WHERE option_code IS NOT NULL)
SELECT CAST((SELECT count(*) FROM s) AS BIGINT) AS sales_codes,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS cost_codes,
       CAST((SELECT count(*) FROM s WHERE option_code IN (SELECT option_code FROM c)) AS BIGINT) AS both,
       CAST((SELECT count(*) FROM s WHERE option_code NOT IN (SELECT option_code FROM c)) AS BIGINT) AS sales_only,
       CAST((SELECT count(*) FROM c WHERE option_code NOT IN (SELECT option_code FROM s)) AS BIGINT) AS costs_only,
       CAST((SELECT coalesce(sum(lines), 0) FROM s WHERE option_code NOT IN (SELECT option_code FROM c)) AS BIGINT) AS sales_only_lines
