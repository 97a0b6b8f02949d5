-- with: parsed_listings, holdout_split, tuned_effects
WITH {ctes}
SELECT s.row_id, s.side, s.rating, m.mu + e1.b + e2.b + e3.b AS prediction
FROM sides s CROSS JOIN mu m
LEFT JOIN t1 e1 ON e1.category IS NOT DISTINCT FROM s.category
LEFT JOIN t2 e2 ON e2.installs IS NOT DISTINCT FROM s.installs
LEFT JOIN t3 e3 ON e3.genres IS NOT DISTINCT FROM s.genres
