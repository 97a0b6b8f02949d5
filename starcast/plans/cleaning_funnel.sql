-- with: parsed_listings
WITH {ctes},
per_app AS (SELECT app, count(*) AS c FROM rated GROUP BY app)
SELECT CAST(1 AS INTEGER) AS "order", 'raw' AS stage, count(*) AS n FROM parsed
UNION ALL SELECT 2, 'after_malformed', count(*) FILTER (WHERE NOT (bad_type OR bad_installs)) FROM parsed
UNION ALL SELECT 3, 'after_unrated', count(*) FROM rated
UNION ALL SELECT 4, 'repeated_apps', count(*) FILTER (WHERE c > 1) FROM per_app
UNION ALL SELECT 5, 'clean', count(*) FROM clean
