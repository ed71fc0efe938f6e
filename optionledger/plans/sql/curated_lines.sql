-- Curated rows of the run date, computed without publishing.
SELECT * FROM curated
