-- bases: demand pricing
SELECT * FROM order_keys
