-- bases: demand pricing orders reconcile
SELECT service_date, pos, product_id, list_price, match_sales AS order_price FROM changes WHERE match_sales IS NOT NULL AND match_sales <> list_price
