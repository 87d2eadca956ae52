-- uses: cases, roc_pr_curves
WITH totals AS (
    SELECT task, model, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
           5 * count(*) FILTER (label = 1 AND score >= 0.5) / (4 * positives + count(*) FILTER (score >= 0.5))
               AS default_f2
    FROM cases GROUP BY task, model HAVING positives > 0
)
SELECT task, model, threshold, tp, fp, positives - tp AS fn, negatives - fp AS tn, "precision", tpr AS recall,
       5 * tp / (5 * tp + 4 * fn + fp) AS f2, default_f2
FROM roc_pr_curves JOIN totals USING (task, model)
QUALIFY row_number() OVER (PARTITION BY task, model ORDER BY f2 DESC, threshold DESC) = 1
