-- Per column of the products: NULLs, NaNs, empty strings, and rows where it alone is missing.
WITH m AS (SELECT *, CAST((id IS NULL) AS INTEGER) + CAST((code IS NULL) AS INTEGER) + CAST((product_name IS NULL) AS INTEGER) + CAST((brands IS NULL) AS INTEGER) + CAST((categories_tags IS NULL) AS INTEGER) + CAST((countries IS NULL) AS INTEGER) + CAST((quantity IS NULL) AS INTEGER) + CAST((nutriscore_grade IS NULL) AS INTEGER) + CAST((nova_group IS NULL) AS INTEGER) + CAST((energy_kcal_100g IS NULL OR isnan(energy_kcal_100g)) AS INTEGER) + CAST((energy_100g IS NULL OR isnan(energy_100g)) AS INTEGER) + CAST((fat_100g IS NULL OR isnan(fat_100g)) AS INTEGER) + CAST((saturated_fat_100g IS NULL OR isnan(saturated_fat_100g)) AS INTEGER) + CAST((carbohydrates_100g IS NULL OR isnan(carbohydrates_100g)) AS INTEGER) + CAST((sugars_100g IS NULL OR isnan(sugars_100g)) AS INTEGER) + CAST((fiber_100g IS NULL OR isnan(fiber_100g)) AS INTEGER) + CAST((proteins_100g IS NULL OR isnan(proteins_100g)) AS INTEGER) + CAST((salt_100g IS NULL OR isnan(salt_100g)) AS INTEGER) + CAST((sodium_100g IS NULL OR isnan(sodium_100g)) AS INTEGER) + CAST((ingredients_text IS NULL) AS INTEGER) + CAST((created_t IS NULL) AS INTEGER) + CAST((last_modified_t IS NULL) AS INTEGER) AS n_missing FROM product_facts)
SELECT 'id' AS column_name, 1 AS position, count(*) AS rows, count(*) FILTER (WHERE id IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (id IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'code' AS column_name, 2 AS position, count(*) AS rows, count(*) FILTER (WHERE code IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE code = '') AS empties,
       count(*) FILTER (WHERE (code IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'product_name' AS column_name, 3 AS position, count(*) AS rows, count(*) FILTER (WHERE product_name IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE product_name = '') AS empties,
       count(*) FILTER (WHERE (product_name IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'brands' AS column_name, 4 AS position, count(*) AS rows, count(*) FILTER (WHERE brands IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE brands = '') AS empties,
       count(*) FILTER (WHERE (brands IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'categories_tags' AS column_name, 5 AS position, count(*) AS rows, count(*) FILTER (WHERE categories_tags IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE categories_tags = '') AS empties,
       count(*) FILTER (WHERE (categories_tags IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'countries' AS column_name, 6 AS position, count(*) AS rows, count(*) FILTER (WHERE countries IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE countries = '') AS empties,
       count(*) FILTER (WHERE (countries IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'quantity' AS column_name, 7 AS position, count(*) AS rows, count(*) FILTER (WHERE quantity IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE quantity = '') AS empties,
       count(*) FILTER (WHERE (quantity IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'nutriscore_grade' AS column_name, 8 AS position, count(*) AS rows, count(*) FILTER (WHERE nutriscore_grade IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE nutriscore_grade = '') AS empties,
       count(*) FILTER (WHERE (nutriscore_grade IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'nova_group' AS column_name, 9 AS position, count(*) AS rows, count(*) FILTER (WHERE nova_group IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (nova_group IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'energy_kcal_100g' AS column_name, 10 AS position, count(*) AS rows, count(*) FILTER (WHERE energy_kcal_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(energy_kcal_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (energy_kcal_100g IS NULL OR isnan(energy_kcal_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'energy_100g' AS column_name, 11 AS position, count(*) AS rows, count(*) FILTER (WHERE energy_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(energy_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (energy_100g IS NULL OR isnan(energy_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'fat_100g' AS column_name, 12 AS position, count(*) AS rows, count(*) FILTER (WHERE fat_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(fat_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (fat_100g IS NULL OR isnan(fat_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'saturated_fat_100g' AS column_name, 13 AS position, count(*) AS rows, count(*) FILTER (WHERE saturated_fat_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(saturated_fat_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (saturated_fat_100g IS NULL OR isnan(saturated_fat_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'carbohydrates_100g' AS column_name, 14 AS position, count(*) AS rows, count(*) FILTER (WHERE carbohydrates_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(carbohydrates_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (carbohydrates_100g IS NULL OR isnan(carbohydrates_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'sugars_100g' AS column_name, 15 AS position, count(*) AS rows, count(*) FILTER (WHERE sugars_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(sugars_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (sugars_100g IS NULL OR isnan(sugars_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'fiber_100g' AS column_name, 16 AS position, count(*) AS rows, count(*) FILTER (WHERE fiber_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(fiber_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (fiber_100g IS NULL OR isnan(fiber_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'proteins_100g' AS column_name, 17 AS position, count(*) AS rows, count(*) FILTER (WHERE proteins_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(proteins_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (proteins_100g IS NULL OR isnan(proteins_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'salt_100g' AS column_name, 18 AS position, count(*) AS rows, count(*) FILTER (WHERE salt_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(salt_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (salt_100g IS NULL OR isnan(salt_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'sodium_100g' AS column_name, 19 AS position, count(*) AS rows, count(*) FILTER (WHERE sodium_100g IS NULL) AS nulls,
       count(*) FILTER (WHERE isnan(sodium_100g)) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (sodium_100g IS NULL OR isnan(sodium_100g)) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'ingredients_text' AS column_name, 20 AS position, count(*) AS rows, count(*) FILTER (WHERE ingredients_text IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, count(*) FILTER (WHERE ingredients_text = '') AS empties,
       count(*) FILTER (WHERE (ingredients_text IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'created_t' AS column_name, 21 AS position, count(*) AS rows, count(*) FILTER (WHERE created_t IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (created_t IS NULL) AND n_missing = 1) AS sole_cause
FROM m
UNION ALL
SELECT 'last_modified_t' AS column_name, 22 AS position, count(*) AS rows, count(*) FILTER (WHERE last_modified_t IS NULL) AS nulls,
       CAST(0 AS BIGINT) AS nans, CAST(0 AS BIGINT) AS empties,
       count(*) FILTER (WHERE (last_modified_t IS NULL) AND n_missing = 1) AS sole_cause
FROM m
