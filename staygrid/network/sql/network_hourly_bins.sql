-- uses: network_cohort, network_lab_results, network_vital_signs, network_bedside_readings
WITH readings AS (
    SELECT stay_id, chartoffset, variable, value
    FROM (
        UNPIVOT network_vital_signs ON COLUMNS(* EXCLUDE (stay_id, chartoffset, entryoffset))
        INTO NAME variable VALUE value
    )
    UNION ALL SELECT * FROM network_lab_results
    UNION ALL SELECT * FROM network_bedside_readings
), pooled AS (
    SELECT * FROM readings
    UNION ALL
    SELECT * REPLACE (left(variable, 3) AS variable) FROM readings
    WHERE variable IN ('sbp_ni', 'dbp_ni', 'mbp_ni')
)
SELECT stay_id, chartoffset // 60 AS bin, variable,
       if(abs(avg(value)) < 1e-9, 0, avg(value)) AS mean, count(*) AS n
FROM pooled JOIN network_cohort USING (stay_id)
WHERE bin <= max_bin
GROUP BY ALL
