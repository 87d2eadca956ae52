-- uses: stay_matrices, stay_split
SELECT source, stay_id, split, n_bins, mort_hosp, matrix::FLOAT[][] AS tensor
FROM stay_matrices JOIN stay_split USING (source, stay_id)
