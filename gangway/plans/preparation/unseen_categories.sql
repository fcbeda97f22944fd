-- The feed's category values that no complete passenger has.
WITH complete AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL AND NOT isnan(age) AND NOT isnan(fare)
), records AS (
  SELECT DISTINCT * FROM passenger_feed
), known AS (
  SELECT * FROM complete UNPIVOT (category FOR column_name IN (sex, embarked, cabin))
), arrived AS (
  SELECT * FROM records UNPIVOT (category FOR column_name IN (sex, embarked, cabin))
)
SELECT column_name, category, count(*) AS n_records,
  count(DISTINCT passenger_id) AS n_passengers, min(received_at) AS first_received_at
FROM arrived ANTI JOIN known USING (column_name, category)
GROUP BY column_name, category
