-- Each numeric input's statistics among survivors and among others.
WITH usable AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL
    AND survived IN (0, 1) AND isfinite(age) AND isfinite(fare)
)
SELECT survived, feature, count(*) AS n_rows, avg(value) AS mean_value,
  stddev_samp(value) AS sd_value, min(value) AS min_value, median(value) AS median_value,
  max(value) AS max_value
FROM (SELECT survived, COLUMNS('^(pclass|age|sibsp|parch|fare)$')::DOUBLE FROM usable)
UNPIVOT (value FOR feature IN (pclass, age, sibsp, parch, fare))
GROUP BY survived, feature
