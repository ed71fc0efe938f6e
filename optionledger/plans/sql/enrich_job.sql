-- The enriched layer of the run date.
SELECT vin, model, model_name, brand, platform, nameplate_display, option_code, option_desc, net_quantity,
       net_sales_price, production_cost, run_date
FROM curated
