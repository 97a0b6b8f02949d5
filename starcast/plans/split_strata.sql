-- with: parsed_listings, holdout_split
WITH {ctes}
SELECT s.stratum, q.b[s.stratum] AS lower, q.b[least(s.stratum + 1, len(q.b))] AS upper,
       count(*) AS n, CAST(ceil(count(*) / 10.0) AS BIGINT) AS candidates,
       count(*) FILTER (WHERE moved) AS moved, count(*) FILTER (WHERE side = 'holdout') AS holdout
FROM sides s, quartiles q GROUP BY s.stratum, q.b
