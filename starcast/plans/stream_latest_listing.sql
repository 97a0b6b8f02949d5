SELECT app, row_id, scraped_at, category, rating, reviews, installs
FROM app_listings
QUALIFY row_number() OVER (PARTITION BY app ORDER BY scraped_at DESC, row_id DESC) = 1
