-- with: parsed_listings
WITH {ctes}
SELECT CAST(1 AS INTEGER) AS position, 'app' AS column_name, count(DISTINCT app) + max(CASE WHEN app IS NULL THEN 1 ELSE 0 END) AS total FROM clean
UNION ALL SELECT 2, 'category', count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) FROM clean
UNION ALL SELECT 3, 'content_rating', count(DISTINCT content_rating) + max(CASE WHEN content_rating IS NULL THEN 1 ELSE 0 END) FROM clean
UNION ALL SELECT 4, 'android_ver', count(DISTINCT android_ver) + max(CASE WHEN android_ver IS NULL THEN 1 ELSE 0 END) FROM clean
UNION ALL SELECT 5, 'genres', count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) FROM clean
