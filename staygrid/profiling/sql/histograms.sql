-- Equal buckets for each source and measure of `measures`, whose k is their number.
WITH present AS (
    SELECT * FROM measures WHERE value IS NOT NULL
), ranges AS (
    SELECT source, measure, k, count(*) AS total,
           min(value) - if(min(value) = max(value), 0.5, 0) AS low,
           max(value) + if(min(value) = max(value), 0.5, 0) AS high
    FROM present GROUP BY ALL
), counts AS (
    SELECT source, measure, least(floor((value - low) * k / (high - low)), k - 1)::INT AS bucket, count(*) AS n
    FROM present JOIN ranges USING (source, measure, k) GROUP BY ALL
), buckets AS (
    SELECT *, (high - low) / k AS width, unnest(range(k))::INT AS bucket FROM ranges
)
SELECT source, measure, bucket, low + bucket * width AS low_edge, low + (bucket + 1) * width AS high_edge,
       coalesce(n, 0) AS n, coalesce(n, 0) / (total * width) AS density
FROM buckets LEFT JOIN counts USING (source, measure, bucket)
