-- The five lowest-id products.
SELECT id, code, product_name FROM product_facts ORDER BY id LIMIT 5
