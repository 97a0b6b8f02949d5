-- with: parsed_listings, holdout_split, plain_effects
WITH {ctes},
w AS (SELECT (max(b) - min(b)) / 9 AS w FROM p1)
SELECT CASE WHEN w.w = 0 THEN p1.b ELSE ceil(p1.b / w.w - 0.5) * w.w END AS bin_center, count(*) AS count
FROM p1, w GROUP BY 1
