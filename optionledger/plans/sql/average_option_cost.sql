-- Average non-zero cost per option code.
SELECT option_code, avg_material_cost, cost_rows FROM avg_cost
