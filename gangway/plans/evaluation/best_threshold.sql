-- The score above which predicting survival has the highest balanced accuracy.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
), candidates AS (
  SELECT DISTINCT model_name, score AS threshold,
    (sum(survived) OVER rising)::BIGINT AS fn, (sum(1 - survived) OVER rising)::BIGINT AS tn,
    (sum(survived) OVER whole)::BIGINT AS n_pos, (sum(1 - survived) OVER whole)::BIGINT AS n_neg
  FROM counted
  WINDOW whole AS (PARTITION BY model_name), rising AS (PARTITION BY model_name ORDER BY score)
)
SELECT *, (tp / (tp + fn) + tn / (tn + fp)) / 2 AS auc
FROM (SELECT model_name, threshold, n_pos - fn AS tp, n_neg - tn AS fp, tn, fn FROM candidates)
WHERE tp + fn > 0 AND tn + fp > 0
QUALIFY row_number() OVER (
  PARTITION BY model_name ORDER BY tp * (tn + fp) + tn * (tp + fn) DESC, threshold DESC) = 1
