-- Detail, brand subtotal and grand total rows.
SELECT CASE grouping(brand, platform) WHEN 0 THEN 'detail' WHEN 1 THEN 'brand' ELSE 'all' END AS level,
       brand, platform, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(net_sales_price) AS DECIMAL(38,9)) AS total_sales,
       CAST(sum(production_cost) AS DECIMAL(38,9)) AS total_cost,
       CAST(sum(profit_per_transaction) AS DECIMAL(38,9)) AS total_profit
FROM curated GROUP BY ROLLUP (brand, platform)
