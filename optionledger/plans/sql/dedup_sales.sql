-- Sales rows distinct over the six sales columns.
SELECT * FROM deduped
