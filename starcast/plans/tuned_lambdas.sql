-- with: parsed_listings, holdout_split, tuned_effects
WITH {ctes}
SELECT CAST(1 AS INTEGER) AS stage, 'category' AS factor, lam AS lambda, rmse FROM l1
UNION ALL SELECT 2, 'installs', lam, rmse FROM l2
UNION ALL SELECT 3, 'genres', lam, rmse FROM l3
