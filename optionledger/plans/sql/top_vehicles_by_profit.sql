-- The hundred most profitable identified vehicles.
, per_vin AS (
  SELECT vin, CAST(sum(profit_per_transaction) AS DECIMAL(38,9)) AS total_profit,
         CAST(sum(net_sales_price) AS DECIMAL(38,9)) AS total_sales
  FROM curated WHERE vin <> 'Unknown' GROUP BY vin)
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, vin ASC) AS INTEGER) AS rank, vin, total_profit, total_sales
FROM per_vin ORDER BY total_profit DESC, vin ASC LIMIT 100
