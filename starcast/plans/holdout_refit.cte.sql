f1 AS MATERIALIZED (
  SELECT h.category, count(*) AS n, sum(h.rating - m.mu) / (count(*) + l.lam) AS b
  FROM hold h CROSS JOIN mu m CROSS JOIN l1 l GROUP BY h.category, l.lam
),
f2 AS MATERIALIZED (
  SELECT h.installs, count(*) AS n, sum(h.rating - m.mu - e.b) / (count(*) + l.lam) AS b
  FROM hold h CROSS JOIN mu m CROSS JOIN l2 l
  LEFT JOIN f1 e ON e.category IS NOT DISTINCT FROM h.category
  GROUP BY h.installs, l.lam
),
f3 AS MATERIALIZED (
  SELECT h.genres, count(*) AS n, sum(h.rating - m.mu - e1.b - e2.b) / (count(*) + l.lam) AS b
  FROM hold h CROSS JOIN mu m CROSS JOIN l3 l
  LEFT JOIN f1 e1 ON e1.category IS NOT DISTINCT FROM h.category
  LEFT JOIN f2 e2 ON e2.installs IS NOT DISTINCT FROM h.installs
  GROUP BY h.genres, l.lam
),
refit_scored AS MATERIALIZED (
  SELECT c.*, m.mu + e1.b + e2.b + e3.b AS prediction
  FROM clean c CROSS JOIN mu m
  LEFT JOIN f1 e1 ON e1.category IS NOT DISTINCT FROM c.category
  LEFT JOIN f2 e2 ON e2.installs IS NOT DISTINCT FROM c.installs
  LEFT JOIN f3 e3 ON e3.genres IS NOT DISTINCT FROM c.genres
)
