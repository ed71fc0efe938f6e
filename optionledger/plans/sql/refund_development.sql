SELECT * FROM (
WITH lines AS (
    SELECT vin, option_code, sales_price, date_trunc('month', min(extract_date)) AS month
    FROM option_sales
    WHERE vin IS NOT NULL AND option_code IS NOT NULL AND sales_price IS NOT NULL
    GROUP BY vin, option_quantities, option_code, option_desc, model_text, sales_price
), first_sales AS (
    SELECT vin, option_code, min(month) AS sale_month FROM lines WHERE sales_price > 0 GROUP BY ALL
), dated AS (
    SELECT sale_month, datediff('month', sale_month, month) AS months_after, sales_price
    FROM lines JOIN first_sales USING (vin, option_code)
), totals AS (
    SELECT sale_month, sum(sales_price) AS sales FROM dated WHERE sales_price > 0 GROUP BY ALL
), refunded AS (
    SELECT sale_month, months_after, -sum(sales_price) AS refunds FROM dated WHERE sales_price < 0 GROUP BY ALL
)
SELECT CAST(sale_month AS DATE) AS sale_month, CAST(months_after AS INTEGER) AS months_after, sales, refunds,
       CAST(sum(refunds) OVER (PARTITION BY sale_month ORDER BY months_after) AS DOUBLE) / CAST(sales AS DOUBLE)
           AS refunded_share
FROM refunded JOIN totals USING (sale_month)
)
