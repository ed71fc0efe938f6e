-- Lines and cost per vehicle line label.
SELECT brand, platform, nameplate_display, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(production_cost) AS DECIMAL(38,9)) AS total_cost,
       CAST(sum(production_cost) AS DOUBLE) / count(*) AS avg_cost
FROM curated GROUP BY brand, platform, nameplate_display
