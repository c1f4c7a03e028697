-- After writing the products twice to one target, the target holds the products once.
SELECT * FROM product_facts
