-- `cells` and `cultures` as one array of the 184 measurement columns per stay and bin.
WITH paired AS (
    SELECT stay_id, bin, flatten(list([if(abs(mean) < 1e-9, 0, mean), n] ORDER BY position)) AS pairs
    FROM cells
    GROUP BY stay_id, bin
)
SELECT stay_id, bin,
       pairs[1:110]
       || flatten([[x, (x IS NOT NULL)::INT] FOR x IN [screen, positive_culture, has_sensitivity]])::DOUBLE[]
       || pairs[111:164]
       || [if(site = 'cul_site' || x, 1, 0) FOR x IN [0, 1, 10, 11, 12, 13, 2, 3, 4, 5, 6, 7, 8, 9]]::DOUBLE[]
       AS vitals
FROM paired LEFT JOIN cultures USING (stay_id, bin)
