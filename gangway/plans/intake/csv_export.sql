-- The passenger table after a pass through CSV, where empty text becomes null.
SELECT * REPLACE (
  nullif(full_name, '') AS full_name, nullif(sex, '') AS sex, nullif(ticket, '') AS ticket,
  nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked)
FROM passengers
