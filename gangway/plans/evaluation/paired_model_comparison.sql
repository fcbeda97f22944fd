-- Who is right among every two models, on the passengers that both rated.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
), latest AS (
  SELECT model_name, passenger_id, prediction = survived AS is_right FROM counted
  QUALIFY row_number() OVER (PARTITION BY model_name, passenger_id ORDER BY score_id DESC) = 1
)
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
  count(*) FILTER (a.is_right AND b.is_right) AS both_right,
  count(*) FILTER (a.is_right AND NOT b.is_right) AS only_a_right,
  count(*) FILTER (NOT a.is_right AND b.is_right) AS only_b_right,
  count(*) FILTER (NOT a.is_right AND NOT b.is_right) AS both_wrong,
  (only_a_right - only_b_right) / n_shared AS accuracy_gap
FROM latest a JOIN latest b ON a.passenger_id = b.passenger_id AND a.model_name < b.model_name
GROUP BY model_a, model_b
