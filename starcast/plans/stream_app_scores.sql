SELECT app, count(*) AS raters, avg(stars) AS score, count(*) FILTER (WHERE stars <= 2) AS low, max(reviewed_at) AS last_rated_at
FROM (SELECT DISTINCT review_id, user_id, app, stars, reviewed_at FROM app_reviews WHERE stars BETWEEN 1 AND 5
      QUALIFY row_number() OVER (PARTITION BY user_id, app ORDER BY reviewed_at DESC, review_id DESC) = 1)
GROUP BY app
