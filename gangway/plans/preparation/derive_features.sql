-- The five derived features of every passenger.
SELECT passenger_id,
  CASE WHEN full_name LIKE '%Mr.%' THEN 'Mr' WHEN full_name LIKE '%Mrs.%' THEN 'Mrs'
       WHEN full_name LIKE '%Miss.%' THEN 'Miss' ELSE 'Other' END AS title,
  sibsp::BIGINT + parch + 1 AS family_size,
  CASE WHEN age < 18 THEN 'Child' WHEN age < 65 THEN 'Adult' ELSE 'Elderly' END AS age_group,
  coalesce(substr(cabin, 1, 1), 'Unknown') AS deck,
  CASE WHEN sibsp::BIGINT + parch = 0 THEN 1 ELSE 0 END AS is_alone
FROM passengers
