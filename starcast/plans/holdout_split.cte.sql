quartiles AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0.0, 0.25, 0.5, 0.75, 1.0]))) AS b FROM clean
),
strata AS (
  SELECT c.*, CAST(1 + len(list_filter(q.b[2:], lambda x: x < c.rating)) AS INTEGER) AS stratum,
         md5('1:' || CAST(c.row_id AS VARCHAR)) AS h
  FROM clean c, quartiles q
),
candidates AS MATERIALIZED (
  SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h, row_id)
              <= CAST(ceil(count(*) OVER (PARTITION BY stratum) / 10.0) AS BIGINT) AS candidate
  FROM strata
),
seen_category AS (SELECT DISTINCT category FROM candidates WHERE NOT candidate),
seen_installs AS (SELECT DISTINCT installs FROM candidates WHERE NOT candidate),
seen_genres AS (SELECT DISTINCT genres FROM candidates WHERE NOT candidate),
split AS MATERIALIZED (
  SELECT c.*,
    c.candidate AND (
      NOT EXISTS (SELECT 1 FROM seen_category s WHERE s.category IS NOT DISTINCT FROM c.category)
      OR NOT EXISTS (SELECT 1 FROM seen_installs s WHERE s.installs IS NOT DISTINCT FROM c.installs)
      OR NOT EXISTS (SELECT 1 FROM seen_genres s WHERE s.genres IS NOT DISTINCT FROM c.genres)) AS moved
  FROM candidates c
),
sides AS MATERIALIZED (
  SELECT *, CASE WHEN candidate AND NOT moved THEN 'holdout' ELSE 'training' END AS side FROM split
),
train AS (SELECT * FROM sides WHERE side = 'training'),
hold AS (SELECT * FROM sides WHERE side = 'holdout'),
mu AS (SELECT avg(rating) AS mu FROM train)
