SELECT file_name, files.platform,
       CASE WHEN files.platform NOT IN ('facebook', 'google', 'tiktok') THEN 'unknown_platform'
            WHEN bool_or(NOT file_is_sound) THEN 'aborted' ELSE 'loaded' END AS status,
       min(line_no) FILTER (records.status <> 'loaded') AS first_bad_line,
       count(*) FILTER (file_is_sound) AS rows_loaded,
       (sum(spend) FILTER (file_is_sound))::DOUBLE AS spend_loaded,
       coalesce(sum(length(campaign_name)) FILTER (file_is_sound), 0)::BIGINT AS name_length
FROM ad_report_files files LEFT JOIN csv_records records USING (file_id)
GROUP BY file_id, file_name, files.platform
