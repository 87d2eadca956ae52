-- One row per stay, task and model with a usable label and score.
WITH labels AS (
    UNPIVOT (SELECT stay_id, age, gender, race, COLUMNS('_gt$') FROM saved_predictions)
    ON COLUMNS('_gt$') INTO NAME label_column VALUE label
), scores AS (
    UNPIVOT (SELECT stay_id, COLUMNS('_prob$') FROM saved_predictions)
    ON COLUMNS('_prob$') INTO NAME score_column VALUE score
)
SELECT label_column[:-4] AS task, score_column[-7:-6] AS model, l.stay_id, age, gender, race, label, score
FROM labels l JOIN scores s ON s.stay_id = l.stay_id AND score_column[:-9] = label_column[:-4]
WHERE label IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
