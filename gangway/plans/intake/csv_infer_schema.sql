-- Each file's columns with the first type that fits all their values.
WITH split AS (
  SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN [
      CASE WHEN starts_with(f, '"') THEN replace(substr(f, 2, length(f) - 2), '""', '"') ELSE f END
      FOR f IN regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),', 1)
    ] END AS fields
  FROM manifest_lines
), headings AS (
  SELECT file_id, generate_subscripts(fields, 1) AS column_no, unnest(fields) AS column_name
  FROM split WHERE line_no = 1
), cells AS (
  SELECT l.file_id, generate_subscripts(l.fields, 1) AS column_no, unnest(l.fields) AS value
  FROM split l JOIN split h ON l.file_id = h.file_id AND h.line_no = 1
  WHERE l.line_no > 1 AND l.line_text NOT IN ('', h.line_text) AND len(l.fields) = len(h.fields)
), filled AS (
  SELECT *, value SIMILAR TO '[+-]?[0-9]+' AS is_integer,
    value SIMILAR TO '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN' AS is_decimal
  FROM cells WHERE value <> ''
)
SELECT file_id, column_no::INT AS column_no, column_name,
  CASE WHEN bool_and(is_integer AND try_cast(value AS INT) IS NOT NULL) THEN 'int'
       WHEN bool_and(is_integer AND try_cast(value AS BIGINT) IS NOT NULL) THEN 'bigint'
       WHEN bool_and(is_decimal) THEN 'double' ELSE 'string' END AS data_type,
  count(value) AS n_values
FROM headings LEFT JOIN filled USING (file_id, column_no)
GROUP BY file_id, column_no, column_name
