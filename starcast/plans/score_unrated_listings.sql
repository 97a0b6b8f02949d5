-- with: parsed_listings, holdout_split, tuned_effects
WITH {ctes},
unrated AS (
  SELECT * FROM parsed p
  WHERE NOT (bad_type OR bad_installs) AND NOT rating_is_num
    AND NOT EXISTS (SELECT 1 FROM clean c WHERE c.app IS NOT DISTINCT FROM p.app)
  QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_id) = 1
)
SELECT u.row_id, u.app, u.category, u.installs_num AS installs, u.genres, m.mu + e1.b + e2.b + e3.b AS prediction
FROM unrated u CROSS JOIN mu m
LEFT JOIN t1 e1 ON e1.category IS NOT DISTINCT FROM u.category
LEFT JOIN t2 e2 ON e2.installs IS NOT DISTINCT FROM u.installs_num
LEFT JOIN t3 e3 ON e3.genres IS NOT DISTINCT FROM u.genres
