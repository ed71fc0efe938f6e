-- Units, revenue, cost, profit and margin per option code.
SELECT option_code, CAST(sum(net_quantity) AS BIGINT) AS units,
       CAST(sum(net_sales_price) AS DECIMAL(38,9)) AS revenue,
       CAST(sum(production_cost) AS DECIMAL(38,9)) AS cost,
       CAST(sum(profit_per_transaction) AS DECIMAL(38,9)) AS profit,
       CASE WHEN sum(net_sales_price) = 0 THEN NULL
            ELSE CAST(sum(profit_per_transaction) AS DOUBLE) / CAST(sum(net_sales_price) AS DOUBLE) END AS margin
FROM curated GROUP BY option_code
