-- Net lines priced far above their option's lower median unit price.
, u AS (
  SELECT *, CAST(net_sales_price AS DOUBLE) / net_quantity AS unit_price FROM clean_sales
  WHERE net_quantity > 0 AND net_sales_price > 0 AND option_code IS NOT NULL),
m AS (SELECT option_code, quantile_disc(unit_price, 0.5) AS code_median FROM u GROUP BY option_code)
SELECT u.vin, u.option_code, u.option_desc, u.model, u.model_name, u.net_quantity, u.net_sales_price,
       u.unit_price, m.code_median
FROM u JOIN m ON u.option_code = m.option_code WHERE u.unit_price > 20 * m.code_median
