-- Each model's accuracy, precision, recall, F1, log loss and Brier score.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT model_name, count(score) AS n_rows, n_all - count(score) AS n_skipped,
  avg((prediction = survived)::INT) AS accuracy,
  avg(survived) FILTER (prediction = 1) AS precision_rate,
  avg(prediction) FILTER (survived = 1) AS recall_rate,
  2 * sum(prediction * survived) / nullif(sum(prediction + survived), 0) AS f1,
  avg(-ln(greatest(if(survived = 1, score, 1 - score), 1e-15))) FILTER (score IS NOT NULL)
    AS log_loss,
  avg((score - survived) ^ 2) AS brier
FROM (SELECT model_name, count(*) AS n_all FROM outside_scores GROUP BY model_name)
LEFT JOIN counted USING (model_name)
GROUP BY model_name, n_all
