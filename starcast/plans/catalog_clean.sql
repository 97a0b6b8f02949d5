-- with: parsed_listings
WITH {ctes}
SELECT * FROM clean
