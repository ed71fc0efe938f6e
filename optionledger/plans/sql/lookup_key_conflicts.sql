-- Repeated keys of the lookups.
SELECT 'options' AS lookup, model, option_code, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count(DISTINCT (model, option_code, option_desc, material_cost)) AS BIGINT) AS distinct_rows
FROM clean_options WHERE model IS NOT NULL AND option_code IS NOT NULL
GROUP BY model, option_code HAVING count(*) >= 2
UNION ALL
SELECT 'vehicle_lines', nameplate_code, NULL, count(*),
       count(DISTINCT (nameplate_code, brand, platform, nameplate_display))
FROM clean_vehicle_lines WHERE nameplate_code IS NOT NULL
GROUP BY nameplate_code HAVING count(*) >= 2
