-- Every passenger as of the latest record, with the stored label.
WITH latest AS (
  SELECT * FROM passenger_feed
  QUALIFY row_number() OVER (
    PARTITION BY passenger_id ORDER BY recorded_at DESC NULLS LAST, record_id DESC) = 1
)
SELECT passenger_id, p.survived, l.* EXCLUDE (record_id, passenger_id, recorded_at, received_at),
  record_id
FROM latest l LEFT JOIN passengers p USING (passenger_id)
UNION ALL
SELECT *, NULL FROM passengers ANTI JOIN latest USING (passenger_id)
