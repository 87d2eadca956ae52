-- uses: combined_feature_panel, task_labels, stay_matrices
SELECT task, stay_id, label, flatten([list_resize(series, observed, 0) FOR series IN matrix]) AS features
FROM (SELECT *, regexp_extract(task, '(\d+)h_gap', 1)::INT AS observed FROM task_labels)
JOIN stay_matrices USING (source, stay_id)
WHERE source = 'centre'
