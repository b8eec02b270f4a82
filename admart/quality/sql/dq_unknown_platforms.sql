SELECT platform, count(*) AS file_count, min(file_id) AS first_file_id,
       max(delivered_at)::DATE AS last_delivery_date
FROM ad_report_files WHERE platform NOT IN ('facebook', 'google', 'tiktok') GROUP BY platform
