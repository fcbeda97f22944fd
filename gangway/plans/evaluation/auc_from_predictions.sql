-- Each model's confusion counts and balanced accuracy.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT model_name,
  count(*) FILTER (survived = 1 AND prediction = 1) AS tp,
  count(*) FILTER (survived = 0 AND prediction = 1) AS fp,
  count(*) FILTER (survived = 0 AND prediction = 0) AS tn,
  count(*) FILTER (survived = 1 AND prediction = 0) AS fn,
  (avg(prediction) FILTER (survived = 1) + avg(1 - prediction) FILTER (survived = 0)) / 2 AS auc
FROM counted GROUP BY model_name
