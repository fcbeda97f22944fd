-- The label and feature vector of each complete passenger.
WITH complete AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL AND NOT isnan(age) AND NOT isnan(fare)
), sex_codes AS (
  SELECT sex, i::INT AS sex_index, [(slot = i)::DOUBLE FOR slot IN range(k - 1)] AS sex_vec
  FROM (
    SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS i,
      count(*) OVER () AS k
    FROM complete GROUP BY sex)
)
SELECT passenger_id, survived,
  [pclass::DOUBLE] || sex_vec || [age, sibsp::DOUBLE, parch::DOUBLE, fare] AS features
FROM complete JOIN sex_codes USING (sex)
