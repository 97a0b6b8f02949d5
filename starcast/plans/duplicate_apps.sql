-- with: parsed_listings
WITH {ctes},
per_app AS (SELECT app, count(*) AS count FROM rated GROUP BY app HAVING count(*) > 1)
SELECT app, count, row_number() OVER (ORDER BY count DESC, app ASC NULLS LAST) AS rank FROM per_app
