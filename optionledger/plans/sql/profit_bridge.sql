-- Each option's change in profit between the lines first extracted before July 2026 and those from then on.
, first_rows AS (
  SELECT vin, option_quantities, option_code, option_desc, model_text, sales_price, min(extract_date) AS d
  FROM option_sales GROUP BY vin, option_quantities, option_code, option_desc, model_text, sales_price),
first_keys AS (
  SELECT coalesce(vin, 'Unknown') AS vin, option_code, coalesce(option_desc, 'Unknown') AS option_desc,
         CASE WHEN substring(coalesce(model_text, 'Unknown'), 1, 4) IN ('Free', '    ') THEN 'Unknown'
              ELSE substring(coalesce(model_text, 'Unknown'), 1, 4) END AS model,
         CASE WHEN substr(coalesce(model_text, 'Unknown'), 6) IN ('', 'ander /LR2') THEN 'Unknown'
              ELSE substr(coalesce(model_text, 'Unknown'), 6) END AS model_name,
         min(d) AS first_extract
  FROM first_rows GROUP BY 1, 2, 3, 4, 5),
dated AS (
  SELECT c.*, f.first_extract FROM curated c JOIN first_keys f
    ON c.vin = f.vin AND c.option_code IS NOT DISTINCT FROM f.option_code AND c.option_desc = f.option_desc
   AND c.model = f.model AND c.model_name = f.model_name),
sums AS (
  SELECT option_code,
         coalesce(sum(net_quantity) FILTER (first_extract < DATE '2026-07-01'), 0) AS u1,
         coalesce(sum(net_sales_price) FILTER (first_extract < DATE '2026-07-01'), 0) AS r1,
         coalesce(sum(production_cost) FILTER (first_extract < DATE '2026-07-01'), 0) AS k1,
         coalesce(sum(net_quantity) FILTER (first_extract >= DATE '2026-07-01'), 0) AS u2,
         coalesce(sum(net_sales_price) FILTER (first_extract >= DATE '2026-07-01'), 0) AS r2,
         coalesce(sum(production_cost) FILTER (first_extract >= DATE '2026-07-01'), 0) AS k2
  FROM dated GROUP BY option_code),
d AS (
  SELECT option_code, u1 > 0 AND u2 > 0 AS in_both, r1 - k1 AS profit_1, r2 - k2 AS profit_2,
         CAST(u1 AS DOUBLE) AS u1, CAST(r1 AS DOUBLE) AS r1, CAST(k1 AS DOUBLE) AS k1,
         CAST(u2 AS DOUBLE) AS u2, CAST(r2 AS DOUBLE) AS r2, CAST(k2 AS DOUBLE) AS k2
  FROM sums)
SELECT option_code, profit_1, profit_2,
       CASE WHEN in_both THEN round((u2 - u1) * (r1 - k1) / u1, 6) ELSE 0 END AS volume_effect,
       CASE WHEN in_both THEN round(r2 - u2 * r1 / u1, 6) ELSE 0 END AS price_effect,
       CASE WHEN in_both THEN round(u2 * k1 / u1 - k2, 6) ELSE 0 END AS cost_effect,
       CASE WHEN in_both THEN 0 ELSE round(CAST(profit_2 - profit_1 AS DOUBLE), 6) END AS range_effect
FROM d
