-- uses: cases
WITH banded AS (
    SELECT *, CASE WHEN age <= 0 OR isnan(age) THEN NULL WHEN age <= 30 THEN '18-30' WHEN age <= 50 THEN '31-50'
                   WHEN age <= 65 THEN '51-65' WHEN age <= 80 THEN '66-80' WHEN age <= 100 THEN '81+'
              END AS band
    FROM cases
), grouped AS (
    SELECT task, model, attribute, coalesce(value, 'missing') AS subgroup, count(*) AS n,
           avg(label) AS observed_rate, avg(score) AS mean_score, avg((score >= 0.5)::INT) AS flagged_rate,
           avg((score >= 0.5)::INT) FILTER (label = 1) AS recall
    FROM (SELECT *, unnest(['gender', 'race', 'age_band']) AS attribute, unnest([gender, race, band]) AS value
          FROM banded)
    GROUP BY ALL
)
SELECT *, flagged_rate / nullif(max(flagged_rate) OVER (PARTITION BY task, model, attribute), 0) AS impact_ratio
FROM grouped
