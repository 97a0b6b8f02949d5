-- with: parsed_listings, holdout_split
WITH {ctes}
SELECT row_id, stratum, side, moved FROM sides
