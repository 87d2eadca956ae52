-- uses: centre_stays, centre_plausible_bins
WITH grid AS (
    SELECT stay_id, variable, unnest(generate_series(0, max_bin))::INT AS bin
    FROM centre_stays,
         unnest(['heart_rate', 'sbp', 'dbp', 'mbp', 'sbp_ni', 'dbp_ni', 'mbp_ni', 'resp_rate',
                 'temperature', 'so2', 'glucose']) AS vitals(variable)
)
SELECT g.stay_id, g.variable, g.bin, b.mean AS value, g.bin - b.bin AS hours_since
FROM grid g ASOF JOIN centre_plausible_bins b
  ON g.stay_id = b.stay_id AND g.variable = b.variable AND g.bin >= b.bin
