parsed AS (
  SELECT *,
    coalesce(contains(type, 'NaN'), false) AS bad_type,
    coalesce(regexp_matches(installs, '^[A-Za-z,]'), false) AS bad_installs,
    coalesce(regexp_full_match(rating, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) AS rating_is_num,
    coalesce(regexp_full_match(reviews, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) AS reviews_is_num,
    CASE WHEN coalesce(regexp_full_match(rating, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'), false) THEN CAST(rating AS DOUBLE)
         WHEN rating = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS rating_num,
    CASE WHEN coalesce(regexp_full_match(reviews, '[+-]?([0-9]+([.]0*)?|[.]0+)'), false)
         THEN TRY_CAST(CAST(reviews AS DOUBLE) AS BIGINT) END AS reviews_num,
    CASE WHEN coalesce(regexp_full_match(regexp_replace(installs, '[+/,]', '', 'g'), '[+-]?([0-9]+([.]0*)?|[.]0+)'), false)
         THEN TRY_CAST(CAST(regexp_replace(installs, '[+/,]', '', 'g') AS DOUBLE) AS BIGINT) END AS installs_num
  FROM app_listings
),
rated AS (
  SELECT * FROM parsed WHERE NOT (bad_type OR bad_installs) AND rating_is_num
),
clean AS MATERIALIZED (
  SELECT row_id, app, category, rating_num AS rating, reviews_num AS reviews, size, installs_num AS installs,
         type, price, content_rating, genres, last_updated, current_ver, android_ver, scraped_at
  FROM rated
  QUALIFY row_number() OVER (PARTITION BY app ORDER BY row_id) = 1
)
