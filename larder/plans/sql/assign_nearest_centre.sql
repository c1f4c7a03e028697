-- Nearest of the five lowest-id feature rows, and the squared distance to it.
WITH kept AS (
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
), st AS (
  SELECT count(*) AS n, avg(energy_kcal_100g) AS m0, stddev_samp(energy_kcal_100g) AS s0,
         avg(proteins_100g) AS m1, stddev_samp(proteins_100g) AS s1,
         avg(fat_100g) AS m2, stddev_samp(fat_100g) AS s2
  FROM kept
), f AS (
  SELECT id, energy_kcal_100g, proteins_100g, fat_100g, [CASE WHEN n < 2 OR s0 = 0 THEN 0.0 ELSE (energy_kcal_100g - m0) / s0 END, CASE WHEN n < 2 OR s1 = 0 THEN 0.0 ELSE (proteins_100g - m1) / s1 END, CASE WHEN n < 2 OR s2 = 0 THEN 0.0 ELSE (fat_100g - m2) / s2 END] AS features FROM kept, st
), c0 AS MATERIALIZED (
  SELECT CAST(row_number() OVER (ORDER BY id) - 1 AS INTEGER) AS k, features AS c
  FROM (SELECT id, features FROM f ORDER BY id LIMIT 5)
), a AS (
  SELECT f.id, f.features, min({'d': (f.features[1] - c0.c[1]) * (f.features[1] - c0.c[1]) + (f.features[2] - c0.c[2]) * (f.features[2] - c0.c[2]) + (f.features[3] - c0.c[3]) * (f.features[3] - c0.c[3]), 'k': c0.k}) AS m
  FROM f, c0 GROUP BY f.id, f.features
)
SELECT id, m.k AS prediction, m.d AS distance FROM a
