-- Priced net lines with production cost and rule.
SELECT vin, option_code, option_desc, model, model_name, net_quantity, net_sales_price, production_cost, cost_rule
FROM costed
