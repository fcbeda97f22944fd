-- Survival and mean fare by class, sex, age group and port, with all subtotals.
WITH usable AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL
    AND survived IN (0, 1) AND isfinite(age) AND isfinite(fare)
), grouped AS (
  SELECT *,
    CASE WHEN age < 18 THEN 'Child' WHEN age < 65 THEN 'Adult' ELSE 'Elderly' END AS age_group
  FROM usable
)
SELECT pclass, sex, age_group, embarked, count(*) AS n_rows, sum(survived)::BIGINT AS n_survived,
  avg(survived) AS survival_rate, avg(fare) AS mean_fare
FROM grouped GROUP BY CUBE (pclass, sex, age_group, embarked) HAVING count(*) > 0
