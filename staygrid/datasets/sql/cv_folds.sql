-- uses: task_labels, centre_split
SELECT task, stay_id, label, split,
       if(split = 'test', NULL,
          (row_number() OVER (PARTITION BY task, split = 'test' ORDER BY md5('42:' || stay_id)) - 1) % 5
       )::INT AS fold
FROM task_labels JOIN centre_split USING (stay_id)
WHERE source = 'centre'
