-- uses: comparable_stays
SELECT source, count(*) AS n_stays,
       avg(age) AS age_mean, median(age) AS age_median, stddev_samp(age) AS age_std,
       min(age) AS age_min, max(age) AS age_max,
       avg(los_days) AS los_days_mean, median(los_days) AS los_days_median,
       stddev_samp(los_days) AS los_days_std, min(los_days) AS los_days_min, max(los_days) AS los_days_max,
       100 * count(*) FILTER (gender = 'M') / n_stays AS male_pct,
       100 * count(*) FILTER (gender = 'F') / n_stays AS female_pct
FROM comparable_stays
GROUP BY source
