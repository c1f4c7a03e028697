-- The latest row of each code (greatest modification time, NULL lowest; then greatest id).
WITH r AS (
  SELECT code, id, last_modified_t, count(*) OVER (PARTITION BY code) AS versions,
         row_number() OVER (PARTITION BY code ORDER BY last_modified_t DESC NULLS LAST, id DESC) AS rn
  FROM product_facts
)
SELECT code, id, last_modified_t, versions FROM r WHERE rn = 1
