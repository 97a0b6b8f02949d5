-- with: parsed_listings, holdout_split, tuned_effects, holdout_refit
WITH {ctes}
SELECT 'category' AS factor, category AS level, n, b AS effect FROM f1
UNION ALL SELECT 'installs', CAST(installs AS VARCHAR), n, b FROM f2
UNION ALL SELECT 'genres', genres, n, b FROM f3
