-- Arrival of each landing file against its extract date.
SELECT source_file, min(extract_date) AS extract_date, CAST(count(DISTINCT ingested_at) AS BIGINT) AS deliveries,
       min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at, CAST(count(*) AS BIGINT) AS rows,
       (epoch_us(min(ingested_at)) - epoch_us(CAST(min(extract_date) AS TIMESTAMP))) / 3600000000.0 AS lag_hours
FROM option_sales GROUP BY source_file
