-- The survival rate and lift for each value of each derived feature.
WITH usable AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL
    AND survived IN (0, 1) AND isfinite(age) AND isfinite(fare)
), derived AS (
  SELECT survived,
    CASE WHEN full_name LIKE '%Mr.%' THEN 'Mr' WHEN full_name LIKE '%Mrs.%' THEN 'Mrs'
         WHEN full_name LIKE '%Miss.%' THEN 'Miss' ELSE 'Other' END AS title,
    sibsp::BIGINT + parch + 1 AS family_size,
    CASE WHEN age < 18 THEN 'Child' WHEN age < 65 THEN 'Adult' ELSE 'Elderly' END AS age_group,
    coalesce(substr(cabin, 1, 1), 'Unknown') AS deck,
    CASE WHEN sibsp::BIGINT + parch = 0 THEN 1 ELSE 0 END AS is_alone
  FROM usable
)
SELECT feature, feature_value, count(*) AS n_rows, sum(survived)::BIGINT AS n_survived,
  avg(survived) AS survival_rate,
  avg(survived) / (SELECT nullif(avg(survived), 0) FROM usable) AS lift
FROM (SELECT survived, COLUMNS(* EXCLUDE (survived))::VARCHAR FROM derived)
UNPIVOT (feature_value FOR feature IN (title, family_size, age_group, deck, is_alone))
GROUP BY feature, feature_value
