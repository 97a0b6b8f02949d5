-- with: parsed_listings
WITH {ctes},
tokens AS (
  SELECT unnest(CASE WHEN genres IS NULL THEN [NULL::VARCHAR]
                     ELSE string_split_regex(genres, '[^\p{L}\p{Nd}.]+') END) AS token
  FROM rated
)
SELECT token, count(*) AS count FROM tokens GROUP BY token
