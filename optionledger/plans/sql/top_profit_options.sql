-- The twenty most profitable option codes.
, per_code AS (
  SELECT option_code, CAST(sum(profit_per_transaction) AS DECIMAL(38,9)) AS total_profit,
         CAST(count(*) AS BIGINT) AS lines
  FROM curated WHERE option_code IS NOT NULL GROUP BY option_code)
SELECT CAST(row_number() OVER (ORDER BY total_profit DESC, option_code ASC) AS INTEGER) AS rank,
       option_code, total_profit, lines
FROM per_code ORDER BY total_profit DESC, option_code ASC LIMIT 20
