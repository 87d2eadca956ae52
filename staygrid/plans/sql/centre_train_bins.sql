-- uses: centre_plausible_bins, centre_split
SELECT * FROM centre_plausible_bins
WHERE stay_id IN (SELECT stay_id FROM centre_split WHERE split = 'train')
