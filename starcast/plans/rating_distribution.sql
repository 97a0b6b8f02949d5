-- with: parsed_listings
WITH {ctes}
SELECT rating, count(*) AS count FROM clean WHERE rating <= 5 AND NOT isnan(rating) GROUP BY rating
