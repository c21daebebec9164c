-- bases: demand pricing
SELECT product_id, count(*) AS occurrences, arg_min(page_no, page_no * 1000000 + item_pos) AS first_page_no, arg_min(item_pos, page_no * 1000000 + item_pos) AS first_item_pos, arg_min(name, page_no * 1000000 + item_pos) AS first_name, list(name ORDER BY page_no, item_pos)[2:] AS other_names FROM catalogue WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) >= 2
