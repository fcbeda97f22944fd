-- The well-formed delivered lines with their typed values.
WITH split AS (
  SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
      CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
      FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] END AS fields
  FROM manifest_lines
), typed AS (
  SELECT file_id, line_no, fields,
    CASE WHEN fields[1] SIMILAR TO '[+-]?[0-9]+'
         THEN try_cast(fields[1] AS BIGINT) END AS passenger_id,
    CASE WHEN fields[2] SIMILAR TO '[+-]?[0-9]+'
         THEN try_cast(fields[2] AS INT) END AS survived,
    CASE WHEN fields[3] SIMILAR TO '[+-]?[0-9]+'
         THEN try_cast(fields[3] AS INT) END AS pclass,
    nullif(fields[4], '') AS full_name,
    nullif(fields[5], '') AS sex,
    CASE WHEN fields[6] = 'NaN' OR isfinite(try_cast(fields[6] AS DOUBLE))
           AND fields[6] SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
         THEN try_cast(fields[6] AS DOUBLE) END AS age,
    CASE WHEN fields[7] SIMILAR TO '[+-]?[0-9]+'
         THEN try_cast(fields[7] AS INT) END AS sibsp,
    CASE WHEN fields[8] SIMILAR TO '[+-]?[0-9]+'
         THEN try_cast(fields[8] AS INT) END AS parch,
    nullif(fields[9], '') AS ticket,
    CASE WHEN fields[10] = 'NaN' OR isfinite(try_cast(fields[10] AS DOUBLE))
           AND fields[10] SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'
         THEN try_cast(fields[10] AS DOUBLE) END AS fare,
    nullif(fields[11], '') AS cabin,
    nullif(fields[12], '') AS embarked
  FROM split WHERE line_no > 1 AND line_text <> ''
), checked AS (
  SELECT * EXCLUDE (fields), CASE
      WHEN len(fields) IS DISTINCT FROM 12 THEN 'bad_shape'
      WHEN fields[1] <> '' AND passenger_id IS NULL OR fields[2] <> '' AND survived IS NULL
        OR fields[3] <> '' AND pclass IS NULL OR fields[6] <> '' AND age IS NULL
        OR fields[7] <> '' AND sibsp IS NULL OR fields[8] <> '' AND parch IS NULL
        OR fields[10] <> '' AND fare IS NULL THEN 'bad_number'
      WHEN coalesce(
        survived IS NOT NULL AND pclass IS NOT NULL AND full_name IS NOT NULL AND sex IS NOT NULL
        AND NOT isnan(age) AND sibsp IS NOT NULL AND parch IS NOT NULL AND NOT isnan(fare)
        AND cabin IS NOT NULL AND embarked IS NOT NULL, false) THEN 'kept'
      ELSE 'incomplete' END AS fate
  FROM typed
)
SELECT * EXCLUDE (fate) FROM checked WHERE fate IN ('kept', 'incomplete')
