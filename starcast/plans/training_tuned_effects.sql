-- with: parsed_listings, holdout_split, tuned_effects
WITH {ctes}
SELECT 'category' AS factor, category AS level, n, b AS effect FROM t1
UNION ALL SELECT 'installs', CAST(installs AS VARCHAR), n, b FROM t2
UNION ALL SELECT 'genres', genres, n, b FROM t3
