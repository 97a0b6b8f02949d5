-- with: parsed_listings
WITH {ctes},
kept AS (SELECT app, min(row_id) AS row_id FROM rated GROUP BY app)
SELECT row_id, app, category, rating, reviews, size, installs, type, price, content_rating, genres,
       last_updated, current_ver, android_ver, scraped_at,
       CASE WHEN bad_type OR bad_installs THEN 'malformed' ELSE 'unrated' END AS reason
FROM parsed WHERE (bad_type OR bad_installs) OR NOT rating_is_num
UNION ALL
SELECT r.row_id, r.app, r.category, r.rating, r.reviews, r.size, r.installs, r.type, r.price, r.content_rating, r.genres,
       r.last_updated, r.current_ver, r.android_ver, r.scraped_at, 'repeated app'
FROM rated r WHERE r.row_id NOT IN (SELECT row_id FROM kept)
