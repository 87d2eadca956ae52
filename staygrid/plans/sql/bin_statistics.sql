-- Each variable's mean and deviation over `fitted_bins`.
SELECT variable, count(*) AS n_bins, avg(mean) AS centre, stddev_samp(mean) AS spread
FROM fitted_bins
GROUP BY variable
