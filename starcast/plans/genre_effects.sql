-- with: parsed_listings, holdout_split, plain_effects
WITH {ctes}
SELECT genres, n, b AS effect FROM p3
