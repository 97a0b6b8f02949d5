-- with: parsed_listings, holdout_split, plain_effects
WITH {ctes}
SELECT installs, n, b AS effect FROM p2
