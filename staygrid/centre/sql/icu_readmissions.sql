WITH next_stays AS (
    SELECT a.stay_id, b.stay_id AS next_stay_id, epoch_us(b.icu_intime) - epoch_us(a.icu_outtime) AS gap
    FROM icustay_detail a
    JOIN icustay_detail b
      ON b.subject_id = a.subject_id AND b.stay_id <> a.stay_id AND b.icu_intime > a.icu_outtime
    WHERE b.icu_outtime IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY a.stay_id ORDER BY b.icu_outtime, b.stay_id) = 1
)
SELECT stay_id, subject_id, next_stay_id, gap / 1e6 / 86400 AS gap_days,
       if(gap <= 30 * 86400e6, 1, 0) AS returned_30,
       if(gap <= 30 * 86400e6 AND next_stay_id > stay_id, 1, 0) AS readmission_30
FROM icustay_detail LEFT JOIN next_stays USING (stay_id)
