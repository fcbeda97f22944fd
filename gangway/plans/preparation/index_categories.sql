-- Each category's count and its place by frequency.
WITH complete AS (
  SELECT * FROM passengers
  WHERE COLUMNS(* EXCLUDE (ticket)) IS NOT NULL AND NOT isnan(age) AND NOT isnan(fare)
)
SELECT column_name, category, count(*) AS n_rows,
  (row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category) - 1)::INT
    AS category_index
FROM complete UNPIVOT (category FOR column_name IN (sex, embarked, cabin))
GROUP BY column_name, category
