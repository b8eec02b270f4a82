WITH first_lines AS (
    SELECT file_id, platform, expected,
           regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n')[1] AS line
    FROM ad_report_files JOIN feed_headers USING (platform)),
headers AS (
    SELECT *, [lower(regexp_replace(piece, '^"(.*)"$', '\1'))
               FOR piece IN if(line = '', [], string_split(line, ','))] AS header
    FROM first_lines),
placed AS (
    SELECT *, [list_position(header, piece) FOR piece IN expected IF piece IN header] AS places
    FROM headers WHERE header <> expected)
SELECT file_id, platform,
       array_to_string([piece FOR piece IN expected IF piece NOT IN header], ',')
           AS missing_columns,
       array_to_string([piece FOR piece IN header IF piece NOT IN expected], ',') AS extra_columns,
       places <> list_sort(places) AS is_reordered
FROM placed
