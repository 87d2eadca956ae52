-- uses: rules
SELECT c.stay_id, c.charttime, c.valuenum AS number, r.*
FROM chartevents c JOIN rules r USING (itemid)
WHERE kind = 'vital'
