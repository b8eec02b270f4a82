WITH latest AS (
    SELECT file_id FROM ad_report_files
    QUALIFY row_number() OVER (PARTITION BY platform, file_name
                               ORDER BY delivered_at DESC, file_id DESC) = 1)
SELECT platform, count(*) AS "fact_rows", sum(impressions)::BIGINT AS impressions,
       sum(clicks)::BIGINT AS clicks, sum(spend)::DOUBLE AS spend,
       sum(conversions)::BIGINT AS conversions, sum(conversion_value)::DOUBLE AS conversion_value,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr,
       sum(spend) / nullif(sum(conversions), 0) AS cpa,
       sum(conversion_value) / nullif(sum(spend), 0) AS roas,
       sum(spend) / nullif(sum(sum(spend)) OVER (), 0) AS spend_pct_of_total
FROM csv_records JOIN latest USING (file_id)
WHERE file_is_sound
GROUP BY platform
