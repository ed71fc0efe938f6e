-- Priced lines repeated by repeated cost keys.
, k AS (
  SELECT model, option_code, count(*) AS matches, count(DISTINCT material_cost) AS distinct_costs
  FROM clean_options WHERE model IS NOT NULL AND option_code IS NOT NULL
  GROUP BY model, option_code HAVING count(*) >= 2)
SELECT p.vin, p.option_code, p.option_desc, p.model, p.model_name, p.net_sales_price,
       CAST(k.matches AS BIGINT) AS matches, CAST(k.distinct_costs AS BIGINT) AS distinct_costs,
       CAST(p.net_sales_price * (k.matches - 1) AS DECIMAL(38,9)) AS extra_revenue
FROM priced p JOIN k ON p.model = k.model AND p.option_code = k.option_code
