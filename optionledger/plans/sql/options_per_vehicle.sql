-- Distribution of options bought per vehicle.
, per_vin AS (
  SELECT vin, count(DISTINCT CASE WHEN option_code IS NOT NULL AND net_quantity > 0 THEN option_code END) AS options
  FROM clean_sales WHERE vin <> 'Unknown' GROUP BY vin)
SELECT CAST(options AS BIGINT) AS options, CAST(count(*) AS BIGINT) AS vehicles FROM per_vin GROUP BY options
