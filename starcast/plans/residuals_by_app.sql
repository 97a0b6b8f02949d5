-- with: parsed_listings, holdout_split, tuned_effects, holdout_refit
WITH {ctes},
hs AS (SELECT r.* FROM refit_scored r JOIN hold h ON h.row_id = r.row_id)
SELECT app, CASE WHEN count(prediction) = count(*) THEN avg(prediction) END AS predicted, avg(rating) AS actual,
       avg(rating) - CASE WHEN count(prediction) = count(*) THEN avg(prediction) END AS diff
FROM hs GROUP BY app
