-- The clean sales layer of the run date.
SELECT vin, option_code, option_desc, model, model_name, net_quantity, net_sales_price, run_date FROM clean_sales
