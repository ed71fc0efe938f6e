-- Labelled costed lines with negative profit.
SELECT vin, model, brand, option_code, option_desc, net_quantity, net_sales_price, production_cost,
       CAST(net_sales_price - production_cost AS DECIMAL(38,9)) AS profit, cost_rule
FROM labelled WHERE net_sales_price - production_cost < 0
