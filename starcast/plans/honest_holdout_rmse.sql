-- with: parsed_listings, holdout_split, tuned_effects
WITH {ctes},
scored AS (
  SELECT h.rating, m.mu + e1.b + e2.b + e3.b AS prediction
  FROM hold h CROSS JOIN mu m
  LEFT JOIN t1 e1 ON e1.category IS NOT DISTINCT FROM h.category
  LEFT JOIN t2 e2 ON e2.installs IS NOT DISTINCT FROM h.installs
  LEFT JOIN t3 e3 ON e3.genres IS NOT DISTINCT FROM h.genres
)
SELECT count(*) AS n, count(prediction) AS scored,
       CASE WHEN count(prediction) = count(*) THEN sqrt(avg(power(rating - prediction, 2))) END AS rmse
FROM scored
