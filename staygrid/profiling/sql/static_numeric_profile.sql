-- uses: centre_static_table, network_static_table
WITH centre AS (
    SELECT COLUMNS(* EXCLUDE (
        stay_id, subject_id, hadm_id, gender, race, admittime, dischtime, icu_intime, icu_outtime,
        admission_type, insurance, deathtime, discharge_location, anchor_year_group
    ))::DOUBLE
    FROM centre_static_table
), network AS (
    SELECT COLUMNS(* EXCLUDE (
        stay_id, hospitalid, gender, age, ethnicity, hospitaladmitsource, unitdischargelocation
    ))::DOUBLE
    FROM network_static_table
), cells AS (
    SELECT 'centre' AS source, column_name, if(isnan(cell), NULL, cell) AS value
    FROM centre UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'network', column_name, cell
    FROM network UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT source, column_name, count(value) AS n, 100 * (count(*) - count(value)) / count(*) AS missing_pct,
       avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min_value,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
       max(value) AS max_value
FROM cells
GROUP BY source, column_name
