-- with: parsed_listings, holdout_split, plain_effects
WITH {ctes}
SELECT category, n, b AS effect FROM p1
