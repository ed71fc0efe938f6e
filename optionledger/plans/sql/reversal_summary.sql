-- Reversal counts per option code.
SELECT option_code, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE net_quantity = 0 AND net_sales_price = 0) AS BIGINT) AS zero_net,
       CAST(count(*) FILTER (WHERE net_quantity <= 0) AS BIGINT) AS non_positive_quantity,
       CAST(count(*) FILTER (WHERE net_sales_price < 0) AS BIGINT) AS negative_price,
       CAST(coalesce(sum(-net_sales_price) FILTER (WHERE net_sales_price < 0), 0) AS DECIMAL(38,9)) AS refund_excess
FROM clean_sales GROUP BY option_code
