-- Age and fare with each gap filled by the median of the class, or else of all passengers.
WITH given AS (
  SELECT passenger_id, pclass,
    CASE WHEN isfinite(age) THEN age END AS given_age,
    CASE WHEN isfinite(fare) THEN fare END AS given_fare
  FROM passengers
), filled AS (
  SELECT *,
    coalesce(given_age, median(given_age) FILTER (pclass IS NOT NULL) OVER same_class,
             median(given_age) OVER ()) AS age,
    coalesce(given_fare, median(given_fare) FILTER (pclass IS NOT NULL) OVER same_class,
             median(given_fare) OVER ()) AS fare
  FROM given WINDOW same_class AS (PARTITION BY pclass)
)
SELECT passenger_id, age, fare,
  age IS DISTINCT FROM given_age AS age_imputed, fare IS DISTINCT FROM given_fare AS fare_imputed
FROM filled
