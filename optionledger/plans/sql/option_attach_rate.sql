-- Share of each model's vehicles buying each option.
, bought AS (SELECT * FROM clean_sales WHERE vin <> 'Unknown' AND option_code IS NOT NULL AND net_quantity > 0),
per_model AS (SELECT model, count(DISTINCT vin) AS model_vehicles FROM bought GROUP BY model)
SELECT b.model, b.option_code, CAST(count(DISTINCT b.vin) AS BIGINT) AS vehicles,
       CAST(m.model_vehicles AS BIGINT) AS model_vehicles,
       count(DISTINCT b.vin)::DOUBLE / m.model_vehicles AS attach_rate
FROM bought b JOIN per_model m ON b.model = m.model
GROUP BY b.model, b.option_code, m.model_vehicles
