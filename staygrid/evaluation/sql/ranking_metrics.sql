-- AUC by the rank-sum formula, and average precision as the mean precision at each positive.
-- uses: cases
WITH ranked AS (
    SELECT task, model, label,
           (rank() OVER rising + count(*) OVER rising) / 2 AS middle_rank,
           avg(label) OVER (PARTITION BY task, model ORDER BY score DESC) AS precision_here
    FROM cases
    WINDOW rising AS (PARTITION BY task, model ORDER BY score)
)
SELECT task, model, count(*) AS n_cases, sum(label)::BIGINT AS n_positive,
       (sum(label * middle_rank) - n_positive * (n_positive + 1) / 2)
           / nullif(n_positive * (n_cases - n_positive), 0) AS auc,
       if(n_positive < n_cases, avg(precision_here) FILTER (label = 1), NULL) AS ap
FROM ranked
GROUP BY task, model
