-- with: parsed_listings, holdout_split
WITH {ctes}
SELECT m.mu, (SELECT sqrt(avg(power(h.rating - m.mu, 2))) FROM hold h) AS rmse,
       (SELECT count(*) FROM train) AS n_training, (SELECT count(*) FROM hold) AS n_holdout
FROM mu m
