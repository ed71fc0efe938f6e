-- Repeated rows per raw input.
, s AS (SELECT count(*) AS n FROM option_sales GROUP BY vin, option_quantities, option_code, option_desc, model_text, sales_price),
c AS (SELECT count(*) AS n FROM option_costs GROUP BY model, option_code, option_desc, material_cost, overflow),
v AS (SELECT count(*) AS n FROM vehicle_lines GROUP BY nameplate_code, brand, platform, nameplate_display)
SELECT 'option_sales' AS table_name, CAST(sum(n) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS distinct_rows,
       CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS duplicate_groups, CAST(sum(n) - count(*) AS BIGINT) AS rows_removed FROM s
UNION ALL SELECT 'option_costs', sum(n), count(*), count(*) FILTER (WHERE n > 1), sum(n) - count(*) FROM c
UNION ALL SELECT 'vehicle_lines', sum(n), count(*), count(*) FILTER (WHERE n > 1), sum(n) - count(*) FROM v
