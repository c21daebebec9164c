-- bases: demand pricing
SELECT * FROM lines
