-- uses: admission_measures AS measures, histograms
SELECT * EXCLUDE (source) FROM histograms
