-- Lines, revenue and cost per cost rule.
SELECT cost_rule, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(net_sales_price) AS DECIMAL(38,9)) AS total_sales,
       CAST(sum(production_cost) AS DECIMAL(38,9)) AS total_cost,
       count(*) / (SELECT count(*) FROM costed)::DOUBLE AS share_of_lines
FROM costed GROUP BY cost_rule
