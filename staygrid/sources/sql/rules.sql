-- The concept rules, with a NaN bound read as no bound.
SELECT * REPLACE (if(isnan(low), NULL, low) AS low, if(isnan(high), NULL, high) AS high)
FROM concept_rules
