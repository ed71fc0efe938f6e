-- Option codes with fallback-costed lines.
SELECT c.option_code,
       CAST(count(*) FILTER (WHERE cost_rule = 4) AS BIGINT) AS fallback_lines,
       CAST(coalesce(sum(net_sales_price) FILTER (WHERE cost_rule = 4), 0) AS DECIMAL(38,9)) AS fallback_revenue,
       CAST(coalesce(sum(production_cost) FILTER (WHERE cost_rule = 4), 0) AS DECIMAL(38,9)) AS fallback_cost,
       CAST(count(*) AS BIGINT) AS all_lines,
       coalesce(bool_or(c.option_code IN (SELECT option_code FROM clean_options WHERE option_code IS NOT NULL)), false) AS has_cost_row
FROM costed c GROUP BY c.option_code
HAVING count(*) FILTER (WHERE cost_rule = 4) > 0
