-- with: parsed_listings, holdout_split, tuned_effects, holdout_refit
WITH {ctes},
summary AS (
  SELECT category, count(*) AS n, avg(rating) AS avg_rating, avg(prediction) AS avg_prediction
  FROM refit_scored WHERE prediction IS NOT NULL GROUP BY category
)
SELECT CAST(row_number() OVER (ORDER BY n DESC, category ASC NULLS LAST) AS INTEGER) AS position,
       category, n, round_even(avg_rating, 1) AS avg_rating, round_even(avg_prediction, 1) AS avg_prediction
FROM summary ORDER BY position LIMIT 20
