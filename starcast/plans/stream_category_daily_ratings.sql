-- with: parsed_listings
WITH {ctes},
records AS (SELECT DISTINCT ON (row_id) * FROM parsed)
SELECT category, CAST(timezone('UTC', scraped_at) AS DATE) AS day, count(*) AS listings,
       count(*) FILTER (WHERE rating_num IS NOT NULL AND NOT isnan(rating_num) AND rating_num <= 5) AS rated,
       avg(rating_num) FILTER (WHERE rating_num IS NOT NULL AND NOT isnan(rating_num) AND rating_num <= 5) AS mean_rating
FROM records GROUP BY category, day
