-- The 20 most common values of each text column.
SELECT column_name,
  row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, text_value)::INT AS place,
  text_value, count(*) AS n_rows, count(*) / (SELECT count(*) FROM passengers) AS row_share
FROM passengers UNPIVOT (text_value FOR column_name IN (full_name, sex, ticket, cabin, embarked))
GROUP BY column_name, text_value
QUALIFY place <= 20
