-- with: parsed_listings
WITH {ctes}
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, category ASC NULLS LAST) AS INTEGER) AS position,
       category, count(*) AS count
FROM clean GROUP BY category
ORDER BY position LIMIT 10
