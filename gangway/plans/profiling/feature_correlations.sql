-- Pearson's correlation of every two of nine variables.
WITH usable AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL
    AND survived IN (0, 1) AND isfinite(age) AND isfinite(fare)
), variables AS (
  SELECT passenger_id, age, sibsp::DOUBLE + parch + 1 AS family_size, fare,
    (family_size = 1)::DOUBLE AS is_alone, (sex = 'male')::DOUBLE AS is_male,
    COLUMNS('^(parch|pclass|sibsp|survived)$')::DOUBLE
  FROM usable
), cells AS (
  SELECT * FROM variables UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (passenger_id))))
), features AS (
  SELECT unnest(['age', 'family_size', 'fare', 'is_alone', 'is_male', 'parch', 'pclass', 'sibsp',
                 'survived']) AS name
), pairs AS (
  SELECT a.name AS feature_a, b.name AS feature_b FROM features a JOIN features b ON a.name < b.name
)
SELECT feature_a, feature_b, count(a.value) AS n_rows,
  CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
       THEN corr(a.value, b.value) END AS correlation
FROM pairs
LEFT JOIN cells a ON a.feature = feature_a
LEFT JOIN cells b ON b.feature = feature_b AND b.passenger_id = a.passenger_id
GROUP BY feature_a, feature_b
