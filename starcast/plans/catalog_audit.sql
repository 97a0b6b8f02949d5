-- with: parsed_listings
WITH {ctes}
SELECT 'rows' AS "check", count(*) AS n FROM parsed
UNION ALL SELECT 'rating_not_numeric', count(*) FILTER (WHERE NOT rating_is_num) FROM parsed
UNION ALL SELECT 'reviews_not_numeric', count(*) FILTER (WHERE NOT reviews_is_num) FROM parsed
UNION ALL SELECT 'size_starts_with_letter', count(*) FILTER (WHERE coalesce(ord(left(size, 1)) BETWEEN 65 AND 122, false)) FROM parsed
UNION ALL SELECT 'installs_starts_with_letter_or_comma', count(*) FILTER (WHERE bad_installs) FROM parsed
UNION ALL SELECT 'type_contains_nan', count(*) FILTER (WHERE bad_type) FROM parsed
