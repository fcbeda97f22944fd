-- The incomplete passengers and the columns that they lack.
WITH gaps AS (
  SELECT *, concat_ws(',',
      CASE WHEN survived IS NULL THEN 'survived' END,
      CASE WHEN pclass IS NULL THEN 'pclass' END,
      CASE WHEN full_name IS NULL THEN 'full_name' END,
      CASE WHEN sex IS NULL THEN 'sex' END,
      CASE WHEN age IS NULL OR isnan(age) THEN 'age' END,
      CASE WHEN sibsp IS NULL THEN 'sibsp' END,
      CASE WHEN parch IS NULL THEN 'parch' END,
      CASE WHEN fare IS NULL OR isnan(fare) THEN 'fare' END,
      CASE WHEN cabin IS NULL THEN 'cabin' END,
      CASE WHEN embarked IS NULL THEN 'embarked' END
    ) AS missing_columns
  FROM passengers
)
SELECT passenger_id, missing_columns, len(string_split(missing_columns, ','))::INT AS n_missing
FROM gaps WHERE missing_columns <> ''
