-- with: parsed_listings, holdout_split, tuned_effects, holdout_refit
WITH {ctes}
SELECT category, count(*) AS n, avg(rating) AS avg_rating, avg(prediction) AS avg_prediction
FROM refit_scored WHERE prediction IS NOT NULL GROUP BY category
