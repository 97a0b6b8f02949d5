-- with: parsed_listings
WITH {ctes}
SELECT category, min(installs) AS min_installs, max(installs) AS max_installs FROM clean GROUP BY category
