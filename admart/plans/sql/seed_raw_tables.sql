WITH headers AS (
    SELECT file_id, platform, [lower(piece) FOR piece IN texts] AS header
    FROM csv_lines WHERE line_no = 1),
kept AS (
    SELECT h.platform, header, fields, fields[list_position(header, 'date')] AS day
    FROM csv_lines l JOIN headers h USING (file_id)
    WHERE line_no > 1 AND len(fields) = len(header)
      AND (day IS NULL OR regexp_full_match(day, '\d{4}-\d\d-\d\d') AND day >= '0001'
                          AND try_cast(day AS DATE) IS NOT NULL)),
cells AS (
    SELECT c.platform, column_name, header, fields[list_position(header, column_name)] AS cell
    FROM (SELECT DISTINCT platform, unnest(header) AS column_name FROM headers) c
    LEFT JOIN kept ON kept.platform = c.platform)
SELECT platform, column_name,
       CASE WHEN column_name = 'date' THEN 'date'
            WHEN bool_and(regexp_full_match(cell, '[+-]?\d+'))
                 AND count(try_cast(cell AS BIGINT)) = count(cell) THEN 'bigint'
            WHEN bool_and(regexp_full_match(cell, '[+-]?(\d+\.?\d*|\.\d+)')) THEN 'double'
            ELSE 'string' END AS inferred_type,
       count(header) AS row_count, count(cell) AS non_null_count
FROM cells GROUP BY platform, column_name
