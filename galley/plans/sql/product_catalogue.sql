-- bases: demand pricing
SELECT page_no, item_pos, product_id, name, first_occurrence FROM catalogue_flagged
