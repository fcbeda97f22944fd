-- Each model's score-based AUC with DeLong's standard error, from every row's share of won pairs.
WITH counted AS (
  SELECT * FROM outside_scores
  WHERE survived IN (0, 1) AND score BETWEEN 0 AND 1 AND NOT isnan(score)
), placed AS (
  SELECT model_name, survived,
    (rank() OVER everyone + count(*) OVER everyone - rank() OVER alike - count(*) OVER alike) / 2
      / nullif(count(*) OVER (PARTITION BY model_name)
               - count(*) OVER (PARTITION BY model_name, survived), 0) AS others_below
  FROM counted
  WINDOW everyone AS (PARTITION BY model_name ORDER BY score),
    alike AS (PARTITION BY model_name, survived ORDER BY score)
)
SELECT model_name, count(*) FILTER (survived = 1) AS n_pos, count(*) FILTER (survived = 0) AS n_neg,
  avg(others_below) FILTER (survived = 1) AS auc,
  sqrt(var_samp(others_below) FILTER (survived = 1) / n_pos
       + var_samp(others_below) FILTER (survived = 0) / n_neg) AS std_error
FROM placed GROUP BY model_name
