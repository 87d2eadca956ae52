-- uses: cases
WITH buckets AS (
    SELECT task, model, least(floor(10 * score), 9)::INT AS bucket, count(*) AS n,
           count(*) FILTER (label = 1) AS n_positive, avg(score) AS mean_score, avg(label) AS observed_rate
    FROM cases GROUP BY ALL
), gaps AS (
    SELECT task, model, weighted_avg(abs(mean_score - observed_rate), n) AS calibration_error
    FROM buckets GROUP BY task, model
), errors AS (
    SELECT task, model, avg(pow(score - label, 2)) AS brier FROM cases GROUP BY ALL
)
SELECT * FROM buckets JOIN gaps USING (task, model) JOIN errors USING (task, model)
