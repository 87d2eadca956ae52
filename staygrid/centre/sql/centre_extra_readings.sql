-- uses: centre_extra_entries AS matched, valid_numbers AS valid
SELECT stay_id, charttime, kind, target AS variable, reading AS value FROM valid
