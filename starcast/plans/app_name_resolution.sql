WITH spellings AS (
  SELECT app, upper(regexp_replace(app, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')) AS name,
         count(DISTINCT row_id) AS listings, min(row_id) AS first_id
  FROM app_listings WHERE app IS NOT NULL GROUP BY app
)
SELECT app, first_value(app) OVER (PARTITION BY name ORDER BY listings DESC, first_id) AS canonical_app, listings,
       count(*) OVER (PARTITION BY name) AS spellings
FROM spellings
