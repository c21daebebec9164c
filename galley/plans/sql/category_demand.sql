-- bases: demand
SELECT * FROM cat
