-- with: parsed_listings
WITH {ctes}
SELECT row_id, rating_num AS rating, reviews_num AS reviews, installs_num AS installs FROM parsed
