p1 AS MATERIALIZED (
  SELECT t.category, count(*) AS n, avg(t.rating - m.mu) AS b FROM train t, mu m GROUP BY t.category
),
p2 AS MATERIALIZED (
  SELECT t.installs, count(*) AS n, avg(t.rating - m.mu - e.b) AS b
  FROM train t CROSS JOIN mu m LEFT JOIN p1 e ON e.category IS NOT DISTINCT FROM t.category
  GROUP BY t.installs
),
p3 AS MATERIALIZED (
  SELECT t.genres, count(*) AS n, avg(t.rating - m.mu - e1.b - e2.b) AS b
  FROM train t CROSS JOIN mu m
  LEFT JOIN p1 e1 ON e1.category IS NOT DISTINCT FROM t.category
  LEFT JOIN p2 e2 ON e2.installs IS NOT DISTINCT FROM t.installs
  GROUP BY t.genres
)
