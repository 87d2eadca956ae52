-- The rows of `matched`, each a number with a rule, whose number is valid; converted into `reading`.
SELECT *, (number + shift) * factor AS reading
FROM matched
WHERE isfinite(number)
  AND (low IS NULL OR number > low OR (number = low AND NOT low_open))
  AND (high IS NULL OR number < high OR (number = high AND NOT high_open))
