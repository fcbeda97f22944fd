-- Each model's confusion counts and balanced accuracy per kind of passenger.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
), slices AS (
  SELECT * FROM (
    SELECT passenger_id, pclass::VARCHAR AS pclass, sex,
      CASE WHEN age < 18 THEN 'Child' WHEN age < 65 THEN 'Adult' ELSE 'Elderly' END AS age_group,
      (CASE WHEN sibsp::BIGINT + parch = 0 THEN 1 ELSE 0 END)::VARCHAR AS is_alone
    FROM passengers)
  UNPIVOT INCLUDE NULLS (feature_value FOR feature IN (pclass, sex, age_group, is_alone))
)
SELECT model_name, feature, feature_value,
  count(*) FILTER (survived = 1 AND prediction = 1) AS tp,
  count(*) FILTER (survived = 0 AND prediction = 1) AS fp,
  count(*) FILTER (survived = 0 AND prediction = 0) AS tn,
  count(*) FILTER (survived = 1 AND prediction = 0) AS fn,
  (avg(prediction) FILTER (survived = 1) + avg(1 - prediction) FILTER (survived = 0)) / 2 AS auc
FROM counted JOIN slices USING (passenger_id)
GROUP BY model_name, feature, feature_value
