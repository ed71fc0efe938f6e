-- The clean options layer of the run date.
SELECT model, option_code, option_desc, material_cost, run_date FROM clean_options
