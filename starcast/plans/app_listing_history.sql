-- with: parsed_listings
WITH {ctes},
records AS (SELECT DISTINCT ON (row_id) * FROM parsed)
SELECT app, count(*) AS listings, count(*) FILTER (WHERE rating_is_num) AS rated,
       min(scraped_at) AS first_seen, max(scraped_at) AS last_seen,
       arg_min(rating_num, (scraped_at, row_id)) FILTER (WHERE rating_is_num) AS first_rating,
       arg_max(rating_num, (scraped_at, row_id)) FILTER (WHERE rating_is_num) AS last_rating
FROM records GROUP BY app
