-- Each record with each labelled report on its passenger within the next 168 hours.
SELECT DISTINCT record_id, report_id, passenger_id, survived,
  (epoch_us(reported_at) - epoch_us(recorded_at)) // 1000000 AS wait_seconds
FROM passenger_feed JOIN outcome_reports USING (passenger_id)
WHERE survived IN (0, 1) AND reported_at BETWEEN recorded_at AND recorded_at + INTERVAL 168 HOUR
