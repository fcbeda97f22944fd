-- Each model's balanced accuracy by day and over the seven days up to it.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
), dated AS (
  SELECT *, (scored_at AT TIME ZONE 'UTC')::DATE AS score_date
  FROM counted WHERE scored_at IS NOT NULL
), days AS (
  SELECT model_name, score_date, count(*) AS n_rows,
    (avg(prediction) FILTER (survived = 1) + avg(1 - prediction) FILTER (survived = 0)) / 2 AS auc
  FROM dated GROUP BY ALL
)
SELECT d.model_name, d.score_date, n_rows, auc,
  (avg(prediction) FILTER (survived = 1) + avg(1 - prediction) FILTER (survived = 0)) / 2 AS auc_7d
FROM days d JOIN dated r
  ON r.model_name = d.model_name AND r.score_date BETWEEN d.score_date - 6 AND d.score_date
GROUP BY ALL
