-- Rule counts of the costed lines and the gate decision.
, counts AS (
  SELECT count(*) AS priced_rows,
         count(*) FILTER (WHERE net_sales_price <= 0) AS rule1_rows,
         count(*) FILTER (WHERE net_sales_price > 0 AND material_cost IS NOT NULL) AS rule2_rows,
         count(*) FILTER (WHERE net_sales_price > 0 AND material_cost IS NULL AND avg_material_cost IS NOT NULL) AS rule3_rows,
         count(*) FILTER (WHERE production_cost IS NULL) AS null_cost_rows
  FROM costed)
SELECT CAST(priced_rows AS BIGINT) AS priced_rows, CAST(rule1_rows AS BIGINT) AS rule1_rows,
       CAST(priced_rows - rule1_rows AS BIGINT) AS null_after_rule1, CAST(rule2_rows AS BIGINT) AS rule2_rows,
       CAST(priced_rows - rule1_rows - rule2_rows AS BIGINT) AS null_after_rule2,
       CAST(rule3_rows AS BIGINT) AS rule3_rows,
       CAST(priced_rows - rule1_rows - rule2_rows - rule3_rows AS BIGINT) AS null_after_rule3,
       CAST(priced_rows - rule1_rows - rule2_rows - rule3_rows AS BIGINT) AS rule4_rows,
       CAST(null_cost_rows AS BIGINT) AS null_cost_rows, null_cost_rows = 0 AS gate_passed
FROM counts
