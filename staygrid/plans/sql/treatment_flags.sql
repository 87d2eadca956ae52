-- The 16 flags for every bin of `stays`, from `intervals`.
WITH grid AS (
    SELECT stay_id, unnest(generate_series(0, max_bin))::INT AS bin FROM stays
), active AS (
    SELECT g.stay_id, g.bin, i.treatment
    FROM grid g LEFT JOIN intervals i ON i.stay_id = g.stay_id AND g.bin BETWEEN i.start_bin AND i.end_bin
), counted AS (
    PIVOT active
    ON treatment IN ('vent', 'antibiotic', 'dopamine', 'epinephrine', 'norepinephrine', 'phenylephrine',
                     'vasopressin', 'dobutamine', 'milrinone', 'heparin', 'crrt', 'rbc_trans',
                     'platelets_trans', 'ffp_trans', 'colloid_bolus', 'crystalloid_bolus')
    USING count(*)
    GROUP BY stay_id, bin
)
SELECT stay_id, bin, (COLUMNS(* EXCLUDE (stay_id, bin)) > 0)::INT FROM counted
