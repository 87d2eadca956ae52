SELECT 0::BIGINT AS stay_id, 0 AS bin, '' AS site, 0 AS screen, 0 AS positive_culture, 0 AS has_sensitivity
WHERE false
