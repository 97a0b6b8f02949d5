-- with: parsed_listings
WITH {ctes}
SELECT row_id, app, category, rating_num AS rating FROM parsed
WHERE rating_num IS NOT NULL AND NOT isnan(rating_num) AND rating_num <= 5
