-- Sex and port as an index and a vector without the last category.
WITH complete AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL AND NOT isnan(age) AND NOT isnan(fare)
), sex_codes AS (
  SELECT sex, i::INT AS sex_index,
    [(slot = i)::DOUBLE FOR slot IN range(k - 1)] AS sex_vec
  FROM (
    SELECT sex, row_number() OVER (ORDER BY count(*) DESC, sex) - 1 AS i,
      count(*) OVER () AS k
    FROM complete GROUP BY sex)
), embarked_codes AS (
  SELECT embarked, i::INT AS embarked_index,
    [(slot = i)::DOUBLE FOR slot IN range(k - 1)] AS embarked_vec
  FROM (
    SELECT embarked, row_number() OVER (ORDER BY count(*) DESC, embarked) - 1 AS i,
      count(*) OVER () AS k
    FROM complete GROUP BY embarked)
)
SELECT passenger_id, sex_index, sex_vec, embarked_index, embarked_vec
FROM complete JOIN sex_codes USING (sex) JOIN embarked_codes USING (embarked)
