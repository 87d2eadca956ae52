-- One row per bin of `stays` and variable, with the mean and count that `bins` has for it.
-- uses: variables
SELECT stay_id, bin, variable, position, mean, coalesce(n, 0) AS n
FROM (SELECT stay_id, variables.*, unnest(generate_series(0, max_bin))::INT AS bin FROM stays, variables)
LEFT JOIN bins USING (stay_id, bin, variable)
