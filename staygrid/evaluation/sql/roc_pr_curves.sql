-- uses: cases
SELECT DISTINCT task, model, score AS threshold,
       (sum(label) OVER at_least)::BIGINT AS tp, (sum(1 - label) OVER at_least)::BIGINT AS fp,
       tp / nullif(sum(label) OVER everyone, 0) AS tpr, fp / nullif(sum(1 - label) OVER everyone, 0) AS fpr,
       tp / (tp + fp) AS "precision", avg(label) OVER everyone AS no_skill
FROM cases
WINDOW everyone AS (PARTITION BY task, model), at_least AS (PARTITION BY task, model ORDER BY score DESC)
