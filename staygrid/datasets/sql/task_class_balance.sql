-- uses: task_labels
SELECT source, task, count(*) AS n_total,
       count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
       100 * n_positive / n_total AS pct_positive,
       n_total / nullif(count(DISTINCT label) * n_positive, 0) AS weight_positive,
       n_total / nullif(count(DISTINCT label) * n_negative, 0) AS weight_negative
FROM task_labels
GROUP BY source, task
