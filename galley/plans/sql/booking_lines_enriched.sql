-- bases: demand
SELECT * FROM enriched
