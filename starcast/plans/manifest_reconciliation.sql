WITH listed AS (
  SELECT file_id, count(*) AS listed_times, any_value(file_name) AS file_name, any_value(declared_rows) AS declared_rows
  FROM export_files GROUP BY file_id
), received AS (
  SELECT file_id, count(*) AS n_lines, count(*) FILTER (WHERE line_no > 1) AS actual_rows FROM listing_lines GROUP BY file_id
)
SELECT coalesce(l.file_id, r.file_id) AS file_id, l.file_name, l.declared_rows,
       coalesce(r.actual_rows, 0) AS actual_rows, coalesce(l.listed_times, 0) AS listed_times,
       CASE WHEN coalesce(l.listed_times, 0) > 0 AND coalesce(r.n_lines, 0) = 0 THEN 'missing'
            WHEN coalesce(l.listed_times, 0) = 0 THEN 'unlisted'
            WHEN l.declared_rows IS NULL THEN 'unknown'
            WHEN l.declared_rows <> r.actual_rows THEN 'mismatch'
            ELSE 'ok' END AS status
FROM listed l FULL OUTER JOIN received r ON l.file_id = r.file_id
