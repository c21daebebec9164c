-- bases: demand pricing orders
SELECT * FROM lookup
