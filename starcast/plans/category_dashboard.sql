-- with: parsed_listings, holdout_split, plain_effects
WITH {ctes}
SELECT c.category, count(*) AS apps, avg(c.rating) AS mean_rating, min(c.installs) AS min_installs, max(c.installs) AS max_installs,
       count(DISTINCT c.genres) + max(CASE WHEN c.genres IS NULL THEN 1 ELSE 0 END) AS genres,
       count(*) FILTER (WHERE c.type = 'Paid') AS paid, any_value(e.b) AS effect
FROM clean c LEFT JOIN p1 e ON e.category IS NOT DISTINCT FROM c.category
GROUP BY c.category
