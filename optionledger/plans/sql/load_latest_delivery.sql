-- Rows of each file's latest delivery.
SELECT s.* FROM option_sales s
WHERE s.ingested_at = (SELECT max(ingested_at) FROM option_sales t WHERE t.source_file = s.source_file)
