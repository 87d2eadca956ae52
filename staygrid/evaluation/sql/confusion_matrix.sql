-- uses: cases
SELECT task, model, cell.label, predicted,
       count(*) FILTER (c.label = cell.label AND (score >= 0.5)::INT = predicted) AS n,
       n / nullif(count(*) FILTER (c.label = cell.label), 0) AS share
FROM cases c, (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS cell(label, predicted)
GROUP BY task, model, cell.label, predicted
