-- Products with a value in every column (NULL, or NaN in a DOUBLE column, is missing).
SELECT * FROM product_facts
WHERE id IS NOT NULL
  AND code IS NOT NULL
  AND product_name IS NOT NULL
  AND brands IS NOT NULL
  AND categories_tags IS NOT NULL
  AND countries IS NOT NULL
  AND quantity IS NOT NULL
  AND nutriscore_grade IS NOT NULL
  AND nova_group IS NOT NULL
  AND energy_kcal_100g IS NOT NULL
  AND energy_100g IS NOT NULL
  AND fat_100g IS NOT NULL
  AND saturated_fat_100g IS NOT NULL
  AND carbohydrates_100g IS NOT NULL
  AND sugars_100g IS NOT NULL
  AND fiber_100g IS NOT NULL
  AND proteins_100g IS NOT NULL
  AND salt_100g IS NOT NULL
  AND sodium_100g IS NOT NULL
  AND ingredients_text IS NOT NULL
  AND created_t IS NOT NULL
  AND last_modified_t IS NOT NULL
  AND NOT isnan(energy_kcal_100g)
  AND NOT isnan(energy_100g)
  AND NOT isnan(fat_100g)
  AND NOT isnan(saturated_fat_100g)
  AND NOT isnan(carbohydrates_100g)
  AND NOT isnan(sugars_100g)
  AND NOT isnan(fiber_100g)
  AND NOT isnan(proteins_100g)
  AND NOT isnan(salt_100g)
  AND NOT isnan(sodium_100g)
