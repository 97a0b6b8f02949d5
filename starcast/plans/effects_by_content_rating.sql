-- with: parsed_listings, holdout_split, tuned_effects
WITH {ctes},
r4 AS MATERIALIZED (
  SELECT t.content_rating, t.rating - m.mu - e1.b - e2.b - e3.b AS r FROM train t CROSS JOIN mu m
  LEFT JOIN t1 e1 ON e1.category IS NOT DISTINCT FROM t.category
  LEFT JOIN t2 e2 ON e2.installs IS NOT DISTINCT FROM t.installs
  LEFT JOIN t3 e3 ON e3.genres IS NOT DISTINCT FROM t.genres
),
h4 AS MATERIALIZED (
  SELECT h.content_rating, h.rating - m.mu - e1.b - e2.b - e3.b AS r FROM hold h CROSS JOIN mu m
  LEFT JOIN t1 e1 ON e1.category IS NOT DISTINCT FROM h.category
  LEFT JOIN t2 e2 ON e2.installs IS NOT DISTINCT FROM h.installs
  LEFT JOIN t3 e3 ON e3.genres IS NOT DISTINCT FROM h.genres
),
g4 AS MATERIALIZED (
  SELECT g.lam, t.content_rating, sum(t.r) / (count(*) + g.lam) AS b FROM r4 t CROSS JOIN grid g GROUP BY g.lam, t.content_rating
),
l4 AS (
  SELECT g.lam, sqrt(avg(power(h.r - coalesce(e.b, 0), 2))) AS rmse
  FROM h4 h CROSS JOIN grid g
  LEFT JOIN g4 e ON e.lam = g.lam AND e.content_rating IS NOT DISTINCT FROM h.content_rating
  GROUP BY g.lam ORDER BY rmse, g.lam LIMIT 1
)
SELECT t.content_rating, count(*) AS n, sum(t.r) / (count(*) + l.lam) AS effect, l.lam AS lambda,
       (SELECT sqrt(avg(r * r)) FROM h4) AS rmse_before, l.rmse AS rmse_after
FROM r4 t CROSS JOIN l4 l GROUP BY t.content_rating, l.lam, l.rmse
