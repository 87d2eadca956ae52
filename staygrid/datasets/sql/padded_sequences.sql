-- uses: stay_matrices
SELECT stay_id, least(n_bins, 48) AS n_valid,
       [list_resize(series, 48, -3) FOR series IN matrix]::FLOAT[][] AS padded,
       [(bin >= n_bins)::INT FOR bin IN range(48)] AS pad_mask
FROM stay_matrices
WHERE source = 'centre'
