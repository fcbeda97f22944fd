-- Family size against the number of passengers on the same ticket.
WITH sizes AS (
  SELECT passenger_id, sibsp::BIGINT + parch + 1 AS family_size,
    CASE WHEN sibsp::BIGINT + parch = 0 THEN 1 ELSE 0 END AS is_alone,
    CASE WHEN ticket <> '' THEN count(*) OVER (PARTITION BY ticket) END AS n_on_ticket
  FROM passengers
)
SELECT *, CASE WHEN family_size IS NULL OR n_on_ticket IS NULL THEN 'unknown'
               WHEN n_on_ticket = family_size THEN 'match'
               WHEN n_on_ticket > family_size THEN 'more_on_ticket'
               ELSE 'fewer_on_ticket' END AS verdict
FROM sizes
