SELECT *, CASE WHEN coalesce(contains(type, 'NaN'), false) AND coalesce(regexp_matches(installs, '^[A-Za-z,]'), false) THEN 'both'
               WHEN coalesce(contains(type, 'NaN'), false) THEN 'type' ELSE 'installs' END AS reason
FROM app_listings
WHERE coalesce(contains(type, 'NaN'), false) OR coalesce(regexp_matches(installs, '^[A-Za-z,]'), false)
