-- Claimed against observed survival in ten score bands.
WITH counted AS (
  SELECT *, (score > 0.5)::INT AS prediction FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
)
SELECT model_name, least(floor(10 * score), 9)::INT AS band, count(*) AS n_rows,
  sum(survived)::BIGINT AS n_survived, avg(score) AS mean_score, avg(survived) AS survival_rate
FROM counted GROUP BY model_name, band
