-- uses: centre_stays, centre_fluid_boluses
WITH events AS (
    SELECT stay_id, kind, target AS treatment, starttime, endtime, amount
    FROM treatment_events JOIN concept_rules USING (itemid)
), given AS (
    SELECT stay_id, treatment, starttime, endtime FROM events
    WHERE kind = 'episode' OR (kind = 'dose' AND amount > 0 AND NOT isnan(amount))
    UNION ALL
    SELECT stay_id, treatment, starttime, endtime FROM centre_fluid_boluses
), clipped AS (
    SELECT stay_id, treatment, greatest(given.starttime, icu_intime) AS starttime,
           least(given.endtime, icu_outtime) AS endtime
    FROM given JOIN centre_stays USING (stay_id)
    WHERE given.starttime < icu_outtime AND given.endtime > icu_intime
    UNION
    SELECT stay_id, treatment, min(starttime), max(starttime)
    FROM events JOIN centre_stays USING (stay_id)
    WHERE kind = 'span' AND starttime BETWEEN icu_intime AND icu_outtime
    GROUP BY ALL
)
SELECT clipped.*,
       ((epoch_us(starttime) - epoch_us(icu_intime)) // bin_us)::INT AS start_bin,
       ((epoch_us(endtime) - epoch_us(icu_intime)) // bin_us)::INT AS end_bin
FROM clipped JOIN centre_stays USING (stay_id)
