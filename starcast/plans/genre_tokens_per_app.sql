-- with: parsed_listings
WITH {ctes},
arrays AS (
  SELECT row_id, CASE WHEN genres IS NULL THEN [NULL::VARCHAR]
                      ELSE string_split_regex(genres, '[^\p{L}\p{Nd}.]+') END AS toks
  FROM clean
)
SELECT row_id, CAST(i AS INTEGER) AS position, toks[i] AS token
FROM arrays, range(1, len(toks) + 1) r(i)
