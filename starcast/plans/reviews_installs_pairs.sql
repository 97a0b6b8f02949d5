-- with: parsed_listings
WITH {ctes}
SELECT reviews, installs, count(*) AS count FROM clean GROUP BY reviews, installs
