-- Every non-empty line of the known platforms' files. Its fields are null if its quoting is broken.
WITH numbered AS (
    SELECT file_id, platform, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')
                    AS lines
          FROM ad_report_files WHERE platform IN ('facebook', 'google', 'tiktok'))),
cut AS (
    SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS pieces
    FROM numbered WHERE line <> ''),
unquoted AS (
    SELECT *, CASE WHEN array_to_string(pieces, ',') = line THEN
                  [if(piece[1] = '"', replace(piece[2:-2], '""', '"'), piece) FOR piece IN pieces]
              END AS texts
    FROM cut)
SELECT file_id, platform, line_no, texts,
       [if(piece IN ('', 'NULL', 'null'), NULL, piece) FOR piece IN texts] AS fields
FROM unquoted
