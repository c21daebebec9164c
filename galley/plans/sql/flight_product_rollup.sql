-- bases: demand pricing
SELECT * FROM rollup
