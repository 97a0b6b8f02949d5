-- with: parsed_listings
WITH {ctes},
per_app AS (SELECT app FROM rated GROUP BY app HAVING count(*) > 1)
SELECT row_id, app, category, rating, reviews, size, installs, type, price, content_rating, genres,
       last_updated, current_ver, android_ver, scraped_at
FROM rated r WHERE EXISTS (SELECT 1 FROM per_app p WHERE p.app IS NOT DISTINCT FROM r.app)
