-- with: parsed_listings, holdout_split
WITH {ctes}
SELECT CAST(row_number() OVER (ORDER BY reviews ASC NULLS LAST, row_id) AS INTEGER) AS position, row_id, app, reviews
FROM train ORDER BY position LIMIT 10
