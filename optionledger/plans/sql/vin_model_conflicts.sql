-- Vehicles under two or more model codes.
SELECT vin, list_sort(list(DISTINCT model)) AS models, CAST(count(*) AS BIGINT) AS lines
FROM clean_sales WHERE vin <> 'Unknown' GROUP BY vin HAVING count(DISTINCT model) >= 2
