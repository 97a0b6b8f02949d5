grid AS (SELECT i * 0.25 AS lam FROM range(0, 1601) r(i)),
g1 AS MATERIALIZED (
  SELECT g.lam, t.category, sum(t.rating - m.mu) / (count(*) + g.lam) AS b
  FROM train t CROSS JOIN mu m CROSS JOIN grid g GROUP BY g.lam, t.category
),
c1 AS MATERIALIZED (
  SELECT g.lam,
         CASE WHEN count(e.b) = count(*) THEN sqrt(avg(power(h.rating - m.mu - e.b, 2))) END AS rmse
  FROM hold h CROSS JOIN mu m CROSS JOIN grid g
  LEFT JOIN g1 e ON e.lam = g.lam AND e.category IS NOT DISTINCT FROM h.category
  GROUP BY g.lam
),
l1 AS (SELECT lam, rmse FROM c1 WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),
t1 AS MATERIALIZED (
  SELECT t.category, count(*) AS n, sum(t.rating - m.mu) / (count(*) + l.lam) AS b
  FROM train t CROSS JOIN mu m CROSS JOIN l1 l GROUP BY t.category, l.lam
),
r2 AS MATERIALIZED (
  SELECT t.installs, t.rating - m.mu - e.b AS r FROM train t CROSS JOIN mu m
  LEFT JOIN t1 e ON e.category IS NOT DISTINCT FROM t.category
),
h2 AS MATERIALIZED (
  SELECT h.installs, h.rating - m.mu - e.b AS r FROM hold h CROSS JOIN mu m
  LEFT JOIN t1 e ON e.category IS NOT DISTINCT FROM h.category
),
g2 AS MATERIALIZED (
  SELECT g.lam, t.installs, sum(t.r) / (count(*) + g.lam) AS b FROM r2 t CROSS JOIN grid g GROUP BY g.lam, t.installs
),
c2 AS MATERIALIZED (
  SELECT g.lam, CASE WHEN count(h.r - e.b) = count(*) THEN sqrt(avg(power(h.r - e.b, 2))) END AS rmse
  FROM h2 h CROSS JOIN grid g
  LEFT JOIN g2 e ON e.lam = g.lam AND e.installs IS NOT DISTINCT FROM h.installs
  GROUP BY g.lam
),
l2 AS (SELECT lam, rmse FROM c2 WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),
t2 AS MATERIALIZED (
  SELECT t.installs, count(*) AS n, sum(t.r) / (count(*) + l.lam) AS b FROM r2 t CROSS JOIN l2 l GROUP BY t.installs, l.lam
),
r3 AS MATERIALIZED (
  SELECT t.genres, t.rating - m.mu - e1.b - e2.b AS r FROM train t CROSS JOIN mu m
  LEFT JOIN t1 e1 ON e1.category IS NOT DISTINCT FROM t.category
  LEFT JOIN t2 e2 ON e2.installs IS NOT DISTINCT FROM t.installs
),
h3 AS MATERIALIZED (
  SELECT h.genres, h.rating - m.mu - e1.b - e2.b AS r FROM hold h CROSS JOIN mu m
  LEFT JOIN t1 e1 ON e1.category IS NOT DISTINCT FROM h.category
  LEFT JOIN t2 e2 ON e2.installs IS NOT DISTINCT FROM h.installs
),
g3 AS MATERIALIZED (
  SELECT g.lam, t.genres, sum(t.r) / (count(*) + g.lam) AS b FROM r3 t CROSS JOIN grid g GROUP BY g.lam, t.genres
),
c3 AS MATERIALIZED (
  SELECT g.lam, CASE WHEN count(h.r - e.b) = count(*) THEN sqrt(avg(power(h.r - e.b, 2))) END AS rmse
  FROM h3 h CROSS JOIN grid g
  LEFT JOIN g3 e ON e.lam = g.lam AND e.genres IS NOT DISTINCT FROM h.genres
  GROUP BY g.lam
),
l3 AS (SELECT lam, rmse FROM c3 WHERE rmse IS NOT NULL ORDER BY rmse, lam LIMIT 1),
t3 AS MATERIALIZED (
  SELECT t.genres, count(*) AS n, sum(t.r) / (count(*) + l.lam) AS b FROM r3 t CROSS JOIN l3 l GROUP BY t.genres, l.lam
)
