-- bases: demand
SELECT * FROM demand
