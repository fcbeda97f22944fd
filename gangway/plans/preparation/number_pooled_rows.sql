-- Each row's position in order of trial and passenger id.
SELECT trial, passenger_id, row_number() OVER (ORDER BY trial, passenger_id) AS pooled_id
FROM trial_passengers
