-- with: parsed_listings
WITH {ctes}
SELECT installs, count(*) AS count FROM clean GROUP BY installs HAVING count(*) > 100
