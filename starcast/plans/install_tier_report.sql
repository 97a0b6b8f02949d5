-- with: parsed_listings
WITH {ctes}
SELECT installs, count(*) AS apps, avg(rating) AS mean_rating, avg(reviews) AS mean_reviews,
       count(*) FILTER (WHERE type = 'Paid') / count(*) AS paid_share
FROM clean GROUP BY installs
