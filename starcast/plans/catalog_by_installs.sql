-- with: parsed_listings
WITH {ctes}
SELECT row_number() OVER (ORDER BY installs DESC NULLS LAST, row_id ASC) AS position, row_id, app, installs FROM clean
