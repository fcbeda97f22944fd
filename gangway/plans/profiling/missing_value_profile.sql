-- Each column's gaps and the rows that are dropped for it alone.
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
), cells AS (
  SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM gaps)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (missing_columns))))
)
SELECT column_name, count(missing_columns) AS n_rows,
  count(missing_columns) - count(value) AS n_null,
  count(*) FILTER (column_name IN ('age', 'fare') AND value IN ('nan', '-nan')) AS n_nan,
  count(*) FILTER (value = '') AS n_empty,
  count(*) FILTER (missing_columns = column_name) AS n_sole_cause
FROM (DESCRIBE passengers) LEFT JOIN cells USING (column_name)
GROUP BY column_name
