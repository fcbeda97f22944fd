-- Pearson's chi-square between survival and each discrete column, per trial.
WITH usable AS (
  SELECT * FROM trial_passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL
    AND survived IN (0, 1) AND isfinite(age) AND isfinite(fare)
), cells AS (
  SELECT * FROM (
    SELECT trial, survived, COLUMNS('^(pclass|sex|sibsp|parch|embarked)$')::VARCHAR FROM usable)
  UNPIVOT (value FOR feature IN (pclass, sex, sibsp, parch, embarked))
)
SELECT trial, feature, any_value(n) AS n_rows,
  sum((coalesce(observed, 0) - n_value * n_label / n) ^ 2 / (n_value * n_label / n)) AS chi_square,
  ((count(DISTINCT value) - 1) * (count(DISTINCT survived) - 1))::INT AS dof
FROM (SELECT trial, feature, count(*) AS n FROM cells GROUP BY ALL)
JOIN (SELECT trial, feature, value, count(*) AS n_value FROM cells GROUP BY ALL)
  USING (trial, feature)
JOIN (SELECT trial, feature, survived, count(*) AS n_label FROM cells GROUP BY ALL)
  USING (trial, feature)
LEFT JOIN (SELECT trial, feature, value, survived, count(*) AS observed FROM cells GROUP BY ALL)
  USING (trial, feature, value, survived)
GROUP BY trial, feature
