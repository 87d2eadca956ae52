-- uses: network_lab_revisions AS matched, valid_numbers AS valid
WITH newest AS (
    SELECT * FROM valid
    QUALIFY rank() OVER (
        PARTITION BY stay_id, labname, labresultoffset ORDER BY labresultrevisedoffset DESC
    ) = 1
)
SELECT stay_id, labresultoffset AS chartoffset, target AS variable, max(reading) AS value
FROM newest
GROUP BY ALL
