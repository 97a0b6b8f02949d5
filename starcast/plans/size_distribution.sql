-- with: parsed_listings
WITH {ctes},
sizes AS (
  SELECT size, CASE WHEN regexp_full_match(size, '[0-9]+([.][0-9]+)?[kM]')
    THEN CAST(left(size, -1) AS DOUBLE) * CASE WHEN right(size, 1) = 'M' THEN 1024 ELSE 1 END END AS k
  FROM clean
),
bands AS (
  SELECT CASE WHEN k IS NOT NULL THEN 'sized' WHEN size = 'Varies with device' THEN 'varies' ELSE 'unknown' END AS kind,
         CASE WHEN k < 1 THEN 0 WHEN k IS NOT NULL THEN CAST(power(2, floor(log2(k))) AS BIGINT) END AS from_k
  FROM sizes
)
SELECT kind, from_k, count(*) AS apps, count(*) / (SELECT count(*) FROM clean) AS share FROM bands GROUP BY kind, from_k
