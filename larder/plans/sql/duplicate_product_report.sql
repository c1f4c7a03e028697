-- Groups of products equal in every column but id (NULL equals NULL, NaN equals NaN).
SELECT code, count(*) AS copies, min(id) AS min_id, max(id) AS max_id
FROM product_facts
GROUP BY code, product_name, brands, categories_tags, countries, quantity, nutriscore_grade, nova_group,
         energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g,
         fiber_100g, proteins_100g, salt_100g, sodium_100g, ingredients_text, created_t, last_modified_t
HAVING count(*) >= 2
