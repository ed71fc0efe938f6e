-- Each distinct model text with the code and name the cleaning derives.
SELECT model_text, coalesce(model_text, 'Unknown') AS filled_text,
       CASE WHEN substring(coalesce(model_text, 'Unknown'), 1, 4) IN ('Free', '    ') THEN 'Unknown'
            ELSE substring(coalesce(model_text, 'Unknown'), 1, 4) END AS model,
       CASE WHEN substr(coalesce(model_text, 'Unknown'), 6) IN ('', 'ander /LR2') THEN 'Unknown'
            ELSE substr(coalesce(model_text, 'Unknown'), 6) END AS model_name,
       count(*) AS lines
FROM option_sales GROUP BY model_text
