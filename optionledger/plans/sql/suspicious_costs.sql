-- Looked-up costs that are zero, negative or above the price.
SELECT vin, model, option_code, net_sales_price, production_cost, cost_rule,
       CASE WHEN production_cost = 0 THEN 'zero_cost' WHEN production_cost < 0 THEN 'negative_cost'
            ELSE 'cost_above_price' END AS issue
FROM costed
WHERE cost_rule IN (2, 3) AND (production_cost <= 0 OR production_cost > net_sales_price)
