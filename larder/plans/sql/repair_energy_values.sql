-- Kilocalories repaired from the kilojoules (1 kcal = 4.184 kJ), and the rule that applied.
WITH v AS (
  SELECT id, CASE WHEN NOT isnan(energy_kcal_100g) THEN energy_kcal_100g END AS kcal,
         CASE WHEN isfinite(energy_100g) AND energy_100g > 0 THEN energy_100g END AS kj
  FROM product_facts
), r AS (
  SELECT *, CASE WHEN kj IS NULL THEN 'none'
                 WHEN kcal IS NULL THEN 'filled'
                 WHEN abs(kcal - kj) <= 0.01 * kj THEN 'kilojoules'
                 WHEN abs(kcal / 1000 - kj / 4.184) <= 0.01 * (kj / 4.184) THEN 'thousandfold'
                 ELSE 'none' END AS repair
  FROM v
)
SELECT id, CASE repair WHEN 'none' THEN kcal WHEN 'thousandfold' THEN kcal / 1000 ELSE kj / 4.184 END AS energy_kcal_100g,
       repair
FROM r
