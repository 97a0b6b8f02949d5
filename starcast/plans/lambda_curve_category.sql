-- with: parsed_listings, holdout_split, tuned_effects
WITH {ctes}
SELECT lam, rmse FROM c1
