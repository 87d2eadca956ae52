-- uses: network_cohort
WITH cultures AS (
    SELECT stay_id, culturetakenoffset AS taken, floor(culturetakenoffset / 60)::INT AS bin,
           (SELECT max(target) FROM concept_rules WHERE kind = 'culture_site' AND code = culturesite) AS site,
           CASE WHEN organism = 'no growth' THEN 0 WHEN organism <> '' THEN 1 END AS grown,
           CASE WHEN antibiotic <> '' THEN 1 END AS screen,
           CASE sensitivitylevel WHEN 'Sensitive' THEN 1 WHEN 'Resistant' THEN 0 END AS sensitive
    FROM microlab JOIN network_cohort ON stay_id = patientunitstayid
    WHERE bin BETWEEN 0 AND max_bin
)
SELECT stay_id, bin,
       last(site ORDER BY taken, site) FILTER (site IS NOT NULL) AS site,
       last(grown ORDER BY taken, grown) FILTER (grown IS NOT NULL) AS positive_culture,
       last(screen ORDER BY taken, screen) FILTER (screen IS NOT NULL) AS screen,
       last(sensitive ORDER BY taken, sensitive) FILTER (sensitive IS NOT NULL) AS has_sensitivity
FROM cultures
GROUP BY stay_id, bin
