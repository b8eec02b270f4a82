WITH split AS (
    SELECT *, regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n') AS parts
    FROM ad_report_files WHERE platform IN ('facebook', 'google', 'tiktok')),
files AS (
    SELECT *, [line FOR line IN parts[2:] IF line <> ''] AS lines,
           array_to_string([regexp_replace(name, '(?s)^"(.*)"$', '\1')
                            FOR name IN string_split(lower(parts[1]), ',')], ',') AS header
    FROM split),
texts AS (
    SELECT *, rtrim(array_to_string([header] || parts[2:], chr(10)), chr(10)) AS whole FROM files),
pairs AS (
    SELECT *, lag(file_id) OVER sendings AS previous_file_id, lag(lines) OVER sendings AS old_lines,
           lag(header) OVER sendings AS old_header, lag(whole) OVER sendings AS old_whole
    FROM texts
    WINDOW sendings AS (PARTITION BY platform, file_name ORDER BY delivered_at, file_id)),
matched AS (
    SELECT *, coalesce(list_sum([
               least(len([1 FOR other IN lines IF other = line]),
                     len([1 FOR other IN old_lines IF other = line]))
               FOR line IN list_distinct(lines)]), 0)::BIGINT AS shared
    FROM pairs WHERE previous_file_id IS NOT NULL)
SELECT file_id, platform, file_name, previous_file_id, len(lines) - shared AS added_lines,
       len(old_lines) - shared AS removed_lines,
       CASE WHEN starts_with(old_whole, whole)
                 AND (header <> old_header OR NOT list_has_all(lines, old_lines)) THEN 'cut_short'
            WHEN starts_with(whole, old_whole) AND whole <> old_whole THEN 'extended'
            WHEN header <> old_header THEN 'header_changed'
            WHEN removed_lines > 0 THEN 'corrected'
            WHEN added_lines > 0 THEN 'extended' ELSE 'unchanged' END AS change
FROM matched
