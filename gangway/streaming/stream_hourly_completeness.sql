-- Per UTC hour of entry: all records, the complete ones and the late ones.
WITH records AS (
  SELECT DISTINCT * FROM passenger_feed
)
SELECT to_timestamp(floor(epoch(recorded_at) / 3600) * 3600) AS hour_start, count(*) AS n_records,
  count(*) FILTER (coalesce(
    pclass IS NOT NULL AND full_name IS NOT NULL AND sex IS NOT NULL
    AND NOT isnan(age) AND sibsp IS NOT NULL AND parch IS NOT NULL AND NOT isnan(fare)
    AND cabin IS NOT NULL AND embarked IS NOT NULL, false)) AS n_complete,
  count(*) FILTER (received_at > recorded_at + INTERVAL 1 HOUR) AS n_late
FROM records WHERE recorded_at IS NOT NULL GROUP BY hour_start
