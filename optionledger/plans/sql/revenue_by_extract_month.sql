-- Raw value per first-extract month and model text code.
, firsts AS (
  SELECT vin, option_quantities, option_code, option_desc, model_text, sales_price, min(extract_date) AS d
  FROM option_sales GROUP BY vin, option_quantities, option_code, option_desc, model_text, sales_price)
SELECT CAST(date_trunc('month', d) AS DATE) AS month, substring(model_text, 1, 4) AS model,
       CAST(count(*) AS BIGINT) AS lines,
       CAST(coalesce(sum(sales_price) FILTER (WHERE sales_price > 0), 0) AS DECIMAL(38,9)) AS gross,
       CAST(coalesce(sum(sales_price) FILTER (WHERE sales_price < 0), 0) AS DECIMAL(38,9)) AS refunds,
       CAST(coalesce(sum(sales_price) FILTER (WHERE sales_price > 0), 0)
            + coalesce(sum(sales_price) FILTER (WHERE sales_price < 0), 0) AS DECIMAL(38,9)) AS net
FROM firsts GROUP BY 1, 2
