SELECT * FROM app_listings
WHERE NOT coalesce(regexp_full_match(reviews, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false)
