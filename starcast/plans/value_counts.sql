-- with: parsed_listings
WITH {ctes},
pairs AS (
  SELECT 'size' AS column_name, size AS value FROM rated
  UNION ALL SELECT 'type', type FROM rated
  UNION ALL SELECT 'installs', installs FROM rated
  UNION ALL SELECT 'price', price FROM rated
  UNION ALL SELECT 'content_rating', content_rating FROM rated
  UNION ALL SELECT 'genres', genres FROM rated
  UNION ALL SELECT 'app', app FROM rated
  UNION ALL SELECT 'category', category FROM rated
)
SELECT column_name, value, count(*) AS count FROM pairs GROUP BY column_name, value
