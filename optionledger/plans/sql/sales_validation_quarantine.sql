-- Sales lines with their first quarantine reason.
SELECT vin, option_quantities, option_code, option_desc, model_text, sales_price, source_file,
       CASE WHEN vin IS NULL THEN 'null_vin' WHEN option_code IS NULL THEN 'null_code'
            WHEN sales_price IS NULL THEN 'null_price' WHEN option_quantities IS NULL THEN 'null_quantity' END AS reason
FROM option_sales
