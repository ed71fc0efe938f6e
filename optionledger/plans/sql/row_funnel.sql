-- Row counts per stage.
SELECT 'raw' AS stage, CAST(count(*) AS BIGINT) AS row_count FROM option_sales
UNION ALL SELECT 'distinct', count(*) FROM deduped
UNION ALL SELECT 'netted', count(*) FROM clean_sales
UNION ALL SELECT 'priced', count(*) FROM priced
UNION ALL SELECT 'costed', count(*) FROM costed
UNION ALL SELECT 'curated', count(*) FROM curated
