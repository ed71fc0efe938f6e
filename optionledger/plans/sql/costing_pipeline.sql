-- Stages of one costing run over the option_sales, option_costs and
-- vehicle_lines tables, written in portable SQL. Each report query below
-- appends its own SELECT to this WITH clause.
WITH
deduped AS (
  SELECT DISTINCT vin, option_quantities, option_code, option_desc, model_text, sales_price
  FROM option_sales
),
filled AS (
  SELECT coalesce(vin, 'Unknown') AS vin, option_quantities, option_code,
         coalesce(option_desc, 'Unknown') AS option_desc,
         coalesce(model_text, 'Unknown') AS model_text, sales_price
  FROM deduped
),
split AS (
  SELECT vin, option_quantities, option_code, option_desc, model_text,
         CASE WHEN substring(model_text, 1, 4) IN ('Free', '    ') THEN 'Unknown'
              ELSE substring(model_text, 1, 4) END AS model,
         CASE WHEN substr(model_text, 6) IN ('', 'ander /LR2') THEN 'Unknown'
              ELSE substr(model_text, 6) END AS model_name,
         sales_price
  FROM filled
),
clean_sales AS (
  SELECT vin, option_code, option_desc, model, model_name,
         CAST(sum(option_quantities) AS BIGINT) AS net_quantity,
         CAST(sum(sales_price) AS DECIMAL(38,9)) AS net_sales_price,
         DATE '2026-09-04' AS run_date
  FROM split
  GROUP BY vin, option_code, option_desc, model, model_name
),
cost_checked AS (
  SELECT *,
         CASE WHEN overflow IS NOT NULL THEN 'extra_field'
              WHEN material_cost IS NULL OR trim(material_cost) = '' THEN NULL
              WHEN regexp_full_match(trim(material_cost), '-?([0-9]+[.]?[0-9]*|[.][0-9]+)') THEN NULL
              ELSE 'bad_cost' END AS reason
  FROM option_costs
),
clean_options AS (
  SELECT model, option_code, coalesce(option_desc, 'Unknown') AS option_desc,
         CASE WHEN material_cost IS NULL OR trim(material_cost) = '' THEN NULL
              ELSE CAST(trim(material_cost) AS DECIMAL(38,9)) END AS material_cost,
         DATE '2026-09-04' AS run_date
  FROM cost_checked WHERE reason IS NULL
),
avg_cost AS (
  SELECT option_code,
         CAST(round(CAST(sum(material_cost) AS DOUBLE) / count(material_cost), 9) AS DECIMAL(38,9)) AS avg_material_cost,
         count(material_cost) AS cost_rows
  FROM clean_options
  WHERE option_code IS NOT NULL AND material_cost IS NOT NULL AND material_cost <> 0
  GROUP BY option_code
),
priced AS (
  SELECT * FROM clean_sales WHERE net_sales_price IS NOT NULL
),
looked_up AS (
  SELECT p.vin, p.option_code, p.option_desc, p.model, p.model_name, p.net_quantity, p.net_sales_price,
         o.material_cost, a.avg_material_cost
  FROM priced p
  LEFT JOIN clean_options o ON p.model = o.model AND p.option_code = o.option_code
  LEFT JOIN avg_cost a ON p.option_code = a.option_code
),
costed AS (
  SELECT vin, option_code, option_desc, model, model_name, net_quantity, net_sales_price,
         CAST(CASE WHEN net_sales_price <= 0 THEN 0
                   WHEN material_cost IS NOT NULL THEN material_cost
                   WHEN avg_material_cost IS NOT NULL THEN avg_material_cost
                   ELSE net_sales_price * 0.45 END AS DECIMAL(38,9)) AS production_cost,
         CAST(CASE WHEN net_sales_price <= 0 THEN 1
                   WHEN material_cost IS NOT NULL THEN 2
                   WHEN avg_material_cost IS NOT NULL THEN 3
                   ELSE 4 END AS INTEGER) AS cost_rule,
         material_cost, avg_material_cost
  FROM looked_up
),
clean_vehicle_lines AS (
  SELECT nameplate_code, brand, coalesce(platform, 'Unknown') AS platform,
         coalesce(nameplate_display, 'Unknown') AS nameplate_display, DATE '2026-09-04' AS run_date
  FROM vehicle_lines
),
labelled AS (
  SELECT c.vin, c.model, c.model_name, coalesce(v.brand, 'Unknown') AS brand,
         coalesce(v.platform, 'Unknown') AS platform,
         coalesce(v.nameplate_display, 'Unknown') AS nameplate_display,
         c.option_code, c.option_desc, c.net_quantity, c.net_sales_price, c.production_cost, c.cost_rule
  FROM costed c LEFT JOIN clean_vehicle_lines v ON c.model = v.nameplate_code
),
curated AS (
  SELECT vin, model, model_name, brand, platform, nameplate_display, option_code, option_desc,
         net_quantity, net_sales_price, production_cost,
         CAST(net_sales_price - production_cost AS DECIMAL(38,9)) AS profit_per_transaction,
         DATE '2026-09-04' AS run_date
  FROM labelled
)
