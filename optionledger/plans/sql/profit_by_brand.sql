-- Totals of the run per brand.
SELECT brand, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(net_sales_price) AS DECIMAL(38,9)) AS total_sales,
       CAST(sum(production_cost) AS DECIMAL(38,9)) AS total_cost,
       CAST(sum(profit_per_transaction) AS DECIMAL(38,9)) AS total_profit
FROM curated GROUP BY brand
