-- uses: stay_measures AS measures, histograms
SELECT * FROM histograms
