-- The split of `stays`, in the order of each id's hash under seed 41.
SELECT stay_id,
       CASE WHEN place <= floor(0.7::DOUBLE * n_stays) THEN 'train'
            WHEN place <= floor(0.7::DOUBLE * n_stays) + floor(0.1::DOUBLE * n_stays) THEN 'dev'
            ELSE 'test' END AS split,
       n_stays
FROM (SELECT stay_id, row_number() OVER (ORDER BY md5('41:' || stay_id)) AS place, count(*) OVER () AS n_stays
      FROM stays)
