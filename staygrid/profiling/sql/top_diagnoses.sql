WITH titled AS (
    SELECT target
    FROM (SELECT unnest(diagnoses) AS diagnosis FROM admissions)
    LEFT JOIN (SELECT * FROM concept_rules WHERE kind = 'title')
      ON code = diagnosis.icd_code AND icd_version = diagnosis.icd_version
)
SELECT (row_number() OVER (ORDER BY count(*) DESC, target))::INT AS place, target AS long_title, count(*) AS n,
       (SELECT count(*) FROM titled WHERE target IS NULL) AS n_untitled
FROM titled
WHERE target IS NOT NULL
GROUP BY target
QUALIFY place <= 20
