-- The share kept and the survival of kept and dropped rows, by class and sex.
WITH flagged AS (
  SELECT *, coalesce(
    survived IS NOT NULL AND pclass IS NOT NULL AND full_name IS NOT NULL AND sex IS NOT NULL
    AND NOT isnan(age) AND sibsp IS NOT NULL AND parch IS NOT NULL AND NOT isnan(fare)
    AND cabin IS NOT NULL AND embarked IS NOT NULL, false) AS kept
  FROM passengers
)
SELECT pclass, sex, count(*) AS n_rows, count(*) FILTER (kept) AS n_kept,
  avg(kept::INT) AS kept_share,
  avg(survived) FILTER (kept AND survived IN (0, 1)) AS rate_kept,
  avg(survived) FILTER (NOT kept AND survived IN (0, 1)) AS rate_dropped
FROM flagged GROUP BY pclass, sex
