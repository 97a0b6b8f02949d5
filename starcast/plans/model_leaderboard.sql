-- with: parsed_listings, holdout_split, plain_effects, tuned_effects
WITH {ctes},
scored AS (
  SELECT h.rating, m.mu,
         m.mu + a1.b AS p2, m.mu + a1.b + a2.b AS p3, m.mu + a1.b + a2.b + a3.b AS p4,
         m.mu + b1.b AS p5, m.mu + b1.b + b2.b AS p6, m.mu + b1.b + b2.b + b3.b AS p7
  FROM hold h CROSS JOIN mu m
  LEFT JOIN p1 a1 ON a1.category IS NOT DISTINCT FROM h.category
  LEFT JOIN p2 a2 ON a2.installs IS NOT DISTINCT FROM h.installs
  LEFT JOIN p3 a3 ON a3.genres IS NOT DISTINCT FROM h.genres
  LEFT JOIN t1 b1 ON b1.category IS NOT DISTINCT FROM h.category
  LEFT JOIN t2 b2 ON b2.installs IS NOT DISTINCT FROM h.installs
  LEFT JOIN t3 b3 ON b3.genres IS NOT DISTINCT FROM h.genres
)
SELECT CAST(1 AS INTEGER) AS step, 'Just the average' AS method, sqrt(avg(power(rating - mu, 2))) AS rmse FROM scored
UNION ALL SELECT 2, 'Category Effect Model', CASE WHEN count(p2) = count(*) THEN sqrt(avg(power(rating - p2, 2))) END FROM scored
UNION ALL SELECT 3, 'Category + Installs Effects Model', CASE WHEN count(p3) = count(*) THEN sqrt(avg(power(rating - p3, 2))) END FROM scored
UNION ALL SELECT 4, 'Category + Installs +genres Effects Model', CASE WHEN count(p4) = count(*) THEN sqrt(avg(power(rating - p4, 2))) END FROM scored
UNION ALL SELECT 5, 'Regularized Category Effect Model', CASE WHEN count(p5) = count(*) THEN sqrt(avg(power(rating - p5, 2))) END FROM scored
UNION ALL SELECT 6, 'Regularized Category + Installs Effect Model', CASE WHEN count(p6) = count(*) THEN sqrt(avg(power(rating - p6, 2))) END FROM scored
UNION ALL SELECT 7, 'Regularized Category + Installs + Genres Effect Model', CASE WHEN count(p7) = count(*) THEN sqrt(avg(power(rating - p7, 2))) END FROM scored
