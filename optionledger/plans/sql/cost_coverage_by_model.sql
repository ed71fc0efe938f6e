-- Revenue per model by how its cost was set.
, per_model AS (
  SELECT model, count(*) AS lines,
         coalesce(sum(net_sales_price) FILTER (WHERE cost_rule = 2), 0) AS exact_revenue,
         coalesce(sum(net_sales_price) FILTER (WHERE cost_rule = 3), 0) AS average_revenue,
         coalesce(sum(net_sales_price) FILTER (WHERE cost_rule = 4), 0) AS fallback_revenue
  FROM costed GROUP BY model)
SELECT model, CAST(lines AS BIGINT) AS lines, CAST(exact_revenue AS DECIMAL(38,9)) AS exact_revenue,
       CAST(average_revenue AS DECIMAL(38,9)) AS average_revenue,
       CAST(fallback_revenue AS DECIMAL(38,9)) AS fallback_revenue,
       CASE WHEN exact_revenue + average_revenue + fallback_revenue = 0 THEN NULL
            ELSE CAST(exact_revenue AS DOUBLE) / CAST(exact_revenue + average_revenue + fallback_revenue AS DOUBLE) END
         AS exact_share
FROM per_model
