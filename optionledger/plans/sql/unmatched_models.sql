-- Models of priced lines with no vehicle line.
SELECT model, CAST(count(*) AS BIGINT) AS lines, CAST(sum(net_sales_price) AS DECIMAL(38,9)) AS revenue
FROM priced WHERE model NOT IN (SELECT nameplate_code FROM vehicle_lines WHERE nameplate_code IS NOT NULL)
GROUP BY model
