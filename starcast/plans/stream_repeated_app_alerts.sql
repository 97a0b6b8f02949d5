WITH records AS (SELECT DISTINCT app, row_id FROM app_listings)
SELECT app, count(*) AS records, min(row_id) AS first_row_id, list_sort(list(row_id))[2] AS second_row_id
FROM records GROUP BY app HAVING count(*) >= 2
