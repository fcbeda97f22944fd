-- Each model's 100 most confident mistakes with the passengers' features.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
), worst AS (
  SELECT model_name,
    row_number() OVER (PARTITION BY model_name ORDER BY abs(score - survived) DESC, score_id)::INT
      AS place,
    score_id, passenger_id, survived, abs(score - survived) AS miss
  FROM counted WHERE prediction <> survived
  QUALIFY place <= 100
)
SELECT worst.*, pclass, sex, age, fare FROM worst LEFT JOIN passengers USING (passenger_id)
