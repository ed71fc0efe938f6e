-- Extract dates with rows landing three days late or more.
, l AS (SELECT *, epoch_us(ingested_at) - epoch_us(CAST(extract_date AS TIMESTAMP)) AS lag FROM option_sales)
SELECT extract_date, CAST(count(*) AS BIGINT) AS late_rows, CAST(count(DISTINCT source_file) AS BIGINT) AS files,
       CAST(floor(max(lag) / 86400000000) AS INTEGER) AS max_days_late
FROM l WHERE lag >= 3 * 86400000000 GROUP BY extract_date
