SELECT f.file_id, f.platform,
       CASE WHEN f.platform NOT IN ('facebook', 'google', 'tiktok') THEN 'unknown_platform'
            WHEN bool_or(NOT file_is_sound) THEN 'aborted' ELSE 'loaded' END AS status,
       count(*) FILTER (file_is_sound) AS rows_loaded,
       (sum(spend) FILTER (file_is_sound))::DOUBLE AS spend_loaded,
       min(line_no) FILTER (r.status <> 'loaded') AS first_bad_line
FROM ad_report_files f LEFT JOIN csv_records r ON r.file_id = f.file_id
GROUP BY f.file_id, f.platform
