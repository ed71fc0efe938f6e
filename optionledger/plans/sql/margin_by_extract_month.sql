-- Revenue, cost, profit and margin per option code and month of first extract.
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
   AND c.model = f.model AND c.model_name = f.model_name)
SELECT CAST(date_trunc('month', first_extract) AS DATE) AS month, option_code, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(net_sales_price) AS DECIMAL(38,9)) AS revenue,
       CAST(sum(production_cost) AS DECIMAL(38,9)) AS cost,
       CAST(sum(profit_per_transaction) AS DECIMAL(38,9)) AS profit,
       CASE WHEN sum(net_sales_price) = 0 THEN NULL
            ELSE CAST(sum(profit_per_transaction) AS DOUBLE) / CAST(sum(net_sales_price) AS DOUBLE) END AS margin
FROM dated GROUP BY 1, 2
