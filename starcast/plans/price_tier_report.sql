-- with: parsed_listings
WITH {ctes},
priced AS (
  SELECT rating, reviews,
         CASE WHEN regexp_full_match(price, '[$]?[0-9]+([.][0-9]+)?') THEN CAST(replace(price, '$', '') AS DOUBLE) END AS p
  FROM clean
),
banded AS (
  SELECT CASE WHEN p IS NULL THEN 'unknown' WHEN p = 0 THEN 'free' WHEN p < 1 THEN 'under 1' WHEN p < 10 THEN '1 to 10'
              WHEN p < 100 THEN '10 to 100' ELSE '100 and up' END AS band, rating, reviews
  FROM priced
  UNION ALL SELECT 'paid', rating, reviews FROM priced WHERE p > 0
),
per AS (
  SELECT band, count(*) AS n, avg(rating) AS m, avg(reviews) AS r, var_samp(rating) AS v FROM banded GROUP BY band
)
SELECT b.band, b.n AS apps, b.m AS mean_rating, b.r AS mean_reviews, b.m - f.m AS rating_diff,
       (b.m - f.m) / nullif(sqrt(b.v / b.n + f.v / f.n), 0) AS t
FROM per b LEFT JOIN per f ON f.band = 'free' AND b.band NOT IN ('free', 'unknown')
