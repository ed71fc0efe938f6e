-- Net lines refunded beyond the price.
SELECT vin, option_code, option_desc, model, model_name,
       CAST(sum(option_quantities) AS BIGINT) AS net_quantity,
       CAST(sum(sales_price) AS DECIMAL(38,9)) AS net_sales_price,
       CAST(count(*) AS BIGINT) AS raw_lines,
       CAST(count(*) FILTER (WHERE sales_price < 0) AS BIGINT) AS negative_raw_lines
FROM split GROUP BY vin, option_code, option_desc, model, model_name
HAVING sum(sales_price) < 0
