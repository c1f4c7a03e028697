-- Products whose three feature columns are present and not NaN.
SELECT id, energy_kcal_100g, proteins_100g, fat_100g FROM product_facts
WHERE energy_kcal_100g IS NOT NULL AND NOT isnan(energy_kcal_100g)
  AND proteins_100g IS NOT NULL AND NOT isnan(proteins_100g)
  AND fat_100g IS NOT NULL AND NOT isnan(fat_100g)
