-- Model texts that clean badly.
, t AS (
  SELECT model_text,
         CASE WHEN substring(coalesce(model_text, 'Unknown'), 1, 4) IN ('Free', '    ') THEN 'Unknown'
              ELSE substring(coalesce(model_text, 'Unknown'), 1, 4) END AS model,
         CASE WHEN substr(coalesce(model_text, 'Unknown'), 6) IN ('', 'ander /LR2') THEN 'Unknown'
              ELSE substr(coalesce(model_text, 'Unknown'), 6) END AS model_name,
         count(*) AS lines
  FROM option_sales GROUP BY model_text),
f AS (
  SELECT *, concat_ws(',',
           CASE WHEN model IN ('Unknown', 'Unkn') THEN 'unknown_model' END,
           CASE WHEN model_name = 'Unknown' THEN 'unknown_name' END,
           CASE WHEN regexp_matches(model_text, '^\s|\s$') THEN 'white_space' END,
           CASE WHEN model NOT IN ('Unknown', 'Unkn') AND regexp_matches(model, '[[:lower:]]') THEN 'lower_case' END) AS issues
  FROM t)
SELECT model_text, model, model_name, issues, CAST(lines AS BIGINT) AS lines FROM f WHERE issues <> ''
