-- with: parsed_listings, holdout_split, tuned_effects, holdout_refit
WITH {ctes}
SELECT CAST(row_number() OVER (ORDER BY category ASC NULLS LAST, row_id) AS INTEGER) AS position,
       row_id, app, rating, category, type, genres, prediction
FROM refit_scored WHERE prediction IS NOT NULL
ORDER BY position LIMIT 20
