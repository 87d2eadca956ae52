-- uses: rules, centre_stays
WITH chart AS (
    SELECT c.* FROM chartevents c JOIN centre_stays USING (stay_id)
    WHERE charttime BETWEEN icu_intime AND icu_outtime
), labs AS (
    SELECT DISTINCT stay_id, charttime, itemid, value, valueuom
    FROM labevents JOIN centre_stays USING (hadm_id)
    WHERE charttime BETWEEN icu_intime AND icu_outtime AND valuenum > 0 AND NOT isnan(valuenum)
), typed AS (
    SELECT stay_id, charttime, itemid, 'chart_extra' AS kind, value FROM chart WHERE NOT isnan(valuenum)
    UNION ALL
    SELECT stay_id, charttime, itemid, 'lab_extra', value FROM labs
), numbers AS (
    SELECT stay_id, charttime, itemid, 'chart_single' AS kind, valuenum AS number FROM chart
    UNION ALL
    SELECT stay_id, charttime, itemid, kind,
           try_cast(regexp_extract(value, '^[\s\v]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v]*$', 1) AS DOUBLE)
    FROM typed
)
SELECT * FROM numbers JOIN rules USING (itemid, kind)
