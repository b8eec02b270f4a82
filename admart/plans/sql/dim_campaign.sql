SELECT campaign_key, platform_key, platform, campaign_id, campaign_name, campaign_objective,
       count(DISTINCT ad_group_id) AS ad_group_count, min(ad_date) AS first_active_date,
       max(ad_date) AS last_active_date, sum(spend)::DOUBLE AS total_spend,
       sum(conversions)::BIGINT AS total_conversions
FROM fact_rows GROUP BY ALL
