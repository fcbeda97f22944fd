-- The Kolmogorov-Smirnov distance of each day's inputs from the complete passengers.
WITH complete AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL AND NOT isnan(age) AND NOT isnan(fare)
), records AS (
  SELECT DISTINCT * FROM passenger_feed
), baseline AS (
  SELECT * FROM (SELECT COLUMNS('^(pclass|age|sibsp|parch|fare)$')::DOUBLE FROM complete)
  UNPIVOT (value FOR feature IN (pclass, age, sibsp, parch, fare))
), daily AS (
  SELECT * FROM (
    SELECT (recorded_at AT TIME ZONE 'UTC')::DATE AS record_date,
      COLUMNS('^(pclass|age|sibsp|parch|fare)$')::DOUBLE
    FROM records WHERE recorded_at IS NOT NULL)
  UNPIVOT (value FOR feature IN (pclass, age, sibsp, parch, fare))
  WHERE NOT isnan(value)
), pooled AS (
  SELECT record_date, feature, value, 1 AS own FROM daily
  UNION ALL
  SELECT record_date, feature, value, 0
  FROM baseline JOIN (SELECT DISTINCT record_date, feature FROM daily) USING (feature)
), shares AS (
  SELECT record_date, feature,
    sum(own) OVER rising AS own_below, sum(own) OVER whole AS n_own,
    sum(1 - own) OVER rising AS base_below, sum(1 - own) OVER whole AS n_base
  FROM pooled
  WINDOW whole AS (PARTITION BY record_date, feature),
    rising AS (PARTITION BY record_date, feature ORDER BY value)
)
SELECT record_date, feature, max(n_own)::BIGINT AS n_values,
  max(abs(own_below / n_own - base_below / nullif(n_base, 0))) AS distance
FROM shares GROUP BY record_date, feature
