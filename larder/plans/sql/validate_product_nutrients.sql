-- Failing (id, column) values: negative or infinite, a gram column other than sodium above 100,
-- energy above 900 kcal or 3800 kJ.  NULL and NaN are missing, not failing.
WITH v AS (
  UNPIVOT product_facts
  ON energy_kcal_100g, energy_100g, fat_100g, saturated_fat_100g, carbohydrates_100g, sugars_100g,
     fiber_100g, proteins_100g, salt_100g, sodium_100g
  INTO NAME column_name VALUE value
)
SELECT id, code, column_name, value FROM v
WHERE value IS NOT NULL AND NOT isnan(value)
  AND (value < 0 OR isinf(value)
       OR (column_name = 'energy_kcal_100g' AND value > 900)
       OR (column_name = 'energy_100g' AND value > 3800)
       OR (column_name NOT IN ('energy_kcal_100g', 'energy_100g', 'sodium_100g') AND value > 100))
