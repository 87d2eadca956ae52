-- uses: centre_stays
WITH covered AS (
    SELECT stay_id, starttime, antibiotic, route,
           unnest(generate_series(
               (epoch_us(greatest(starttime, icu_intime)) - epoch_us(icu_intime)) // bin_us,
               (epoch_us(least(endtime, icu_outtime)) - epoch_us(icu_intime)) // bin_us
           ))::INT AS bin
    FROM treatment_events JOIN centre_stays USING (stay_id) JOIN concept_rules USING (itemid)
    WHERE kind = 'episode' AND target = 'antibiotic' AND starttime < icu_outtime AND endtime > icu_intime
)
SELECT stay_id, bin, antibiotic, route
FROM covered
QUALIFY row_number() OVER (
    PARTITION BY stay_id, bin ORDER BY starttime, antibiotic NULLS FIRST, route NULLS FIRST
) = 1
