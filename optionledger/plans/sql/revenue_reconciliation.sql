-- Sales value per stage and change from the previous stage.
, stages AS (
  SELECT 0 AS o, 'raw' AS stage, CAST(coalesce(sum(sales_price), 0) AS DECIMAL(38,9)) AS v FROM option_sales
  UNION ALL SELECT 1, 'distinct', coalesce(sum(sales_price), 0) FROM deduped
  UNION ALL SELECT 2, 'netted', coalesce(sum(net_sales_price), 0) FROM clean_sales
  UNION ALL SELECT 3, 'priced', coalesce(sum(net_sales_price), 0) FROM priced
  UNION ALL SELECT 4, 'curated', coalesce(sum(net_sales_price), 0) FROM curated)
SELECT stage, CAST(v AS DECIMAL(38,9)) AS sales_value,
       CAST(v - lag(v) OVER (ORDER BY o) AS DECIMAL(38,9)) AS difference
FROM stages
