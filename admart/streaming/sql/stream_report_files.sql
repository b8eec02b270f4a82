SELECT platform, ad_date, count(*) AS row_count, sum(spend)::DOUBLE AS spend,
       sum(conversions)::BIGINT AS conversions
FROM csv_records
WHERE file_is_sound
  AND file_id IN (SELECT min(file_id) FROM ad_report_files GROUP BY platform, file_name, content)
GROUP BY ALL
