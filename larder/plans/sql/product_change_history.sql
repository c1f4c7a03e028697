-- Versions of each product code: when each was valid, and the nutrients that differ from the version before.
WITH v AS (
  SELECT code, coalesce(last_modified_t, created_t) AS valid_from, max(id) AS id FROM product_facts GROUP BY ALL
)
SELECT v.code, v.valid_from, lead(v.valid_from) OVER w AS valid_to, v.id,
       CASE WHEN row_number() OVER w = 1 THEN [] ELSE list_filter([
         CASE WHEN energy_kcal_100g IS DISTINCT FROM lag(energy_kcal_100g) OVER w THEN 'energy_kcal_100g' END,
         CASE WHEN energy_100g IS DISTINCT FROM lag(energy_100g) OVER w THEN 'energy_100g' END,
         CASE WHEN fat_100g IS DISTINCT FROM lag(fat_100g) OVER w THEN 'fat_100g' END,
         CASE WHEN saturated_fat_100g IS DISTINCT FROM lag(saturated_fat_100g) OVER w THEN 'saturated_fat_100g' END,
         CASE WHEN carbohydrates_100g IS DISTINCT FROM lag(carbohydrates_100g) OVER w THEN 'carbohydrates_100g' END,
         CASE WHEN sugars_100g IS DISTINCT FROM lag(sugars_100g) OVER w THEN 'sugars_100g' END,
         CASE WHEN fiber_100g IS DISTINCT FROM lag(fiber_100g) OVER w THEN 'fiber_100g' END,
         CASE WHEN proteins_100g IS DISTINCT FROM lag(proteins_100g) OVER w THEN 'proteins_100g' END,
         CASE WHEN salt_100g IS DISTINCT FROM lag(salt_100g) OVER w THEN 'salt_100g' END,
         CASE WHEN sodium_100g IS DISTINCT FROM lag(sodium_100g) OVER w THEN 'sodium_100g' END
       ], lambda name: name IS NOT NULL) END AS changed
FROM v JOIN product_facts p ON p.id = v.id
WINDOW w AS (PARTITION BY v.code ORDER BY v.valid_from)
