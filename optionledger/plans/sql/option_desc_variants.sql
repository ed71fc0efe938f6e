-- Option codes sold under several descriptions.
, d AS (
  SELECT option_code, coalesce(option_desc, 'Unknown') AS option_desc, count(*) AS n
  FROM deduped WHERE option_code IS NOT NULL GROUP BY 1, 2)
SELECT option_code, CAST(count(*) AS BIGINT) AS variants, CAST(sum(n) AS BIGINT) AS lines,
       arg_min(option_desc, (-n, option_desc)) AS top_desc
FROM d GROUP BY option_code HAVING count(*) >= 2
