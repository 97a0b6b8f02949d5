-- with: parsed_listings, holdout_split
WITH {ctes},
x AS (SELECT log10(count(*)) AS x FROM train GROUP BY category),
w AS (SELECT (max(x) - min(x)) / 29 AS w FROM x)
SELECT CASE WHEN w.w = 0 THEN x.x ELSE ceil(x.x / w.w - 0.5) * w.w END AS bin_center, count(*) AS count
FROM x, w GROUP BY 1
