-- with: parsed_listings, holdout_split, tuned_effects, holdout_refit
WITH {ctes}
SELECT row_id, app, category, installs, genres, rating, prediction FROM refit_scored
