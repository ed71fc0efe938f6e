-- Errors of the two estimating cost rules on lines whose exact cost is known.
, known AS (
  SELECT model, option_code, net_sales_price, production_cost FROM costed
  WHERE cost_rule = 2 AND production_cost > 0),
other_models AS (
  SELECT k.model, k.option_code, CAST(sum(o.material_cost) AS DOUBLE) / count(*) AS average
  FROM (SELECT DISTINCT model, option_code FROM known) k
  JOIN clean_options o ON o.option_code = k.option_code AND o.model IS DISTINCT FROM k.model
  WHERE o.material_cost <> 0 GROUP BY k.model, k.option_code),
estimated AS (
  SELECT k.option_code, 3 AS cost_rule, k.production_cost, CAST(round(o.average, 9) AS DECIMAL(38,9)) AS estimate
  FROM known k JOIN other_models o ON o.model = k.model AND o.option_code = k.option_code
  UNION ALL
  SELECT option_code, 4, production_cost, CAST(net_sales_price * 0.45 AS DECIMAL(38,9)) FROM known)
SELECT option_code, cost_rule, count(*) AS lines, sum(production_cost) AS known_cost,
       sum(estimate) AS estimated_cost, sum(abs(production_cost - estimate)) AS absolute_error
FROM estimated GROUP BY option_code, cost_rule
