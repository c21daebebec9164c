-- bases: demand
SELECT * FROM dedup
