-- bases: demand
SELECT * FROM demand WHERE service_date = DATE '2024-10-24'
