-- The rows, columns and spend that each relation of the model must have.
WITH whole AS (
    SELECT count(*) AS all_rows, count(DISTINCT [ad_date]) AS dates,
           count(DISTINCT platform) AS platforms,
           count(DISTINCT (platform, campaign_id)) AS campaign_count,
           count(DISTINCT (platform, ad_date)) FILTER (ad_date IS NOT NULL) AS platform_days,
           count(DISTINCT campaign_objective) AS objectives, sum(spend)::DOUBLE AS spend,
           (sum(spend) FILTER (ad_date IS NOT NULL))::DOUBLE AS dated_spend
    FROM fact_rows)
SELECT 'stg_facebook_ads' AS relation, 'staging' AS layer, count(*) AS row_count,
       14 AS column_count, sum(spend)::DOUBLE AS spend
FROM raw_facebook_ads
UNION ALL SELECT 'stg_google_ads', 'staging', count(*), 13, sum(cost) FROM raw_google_ads
UNION ALL SELECT 'stg_tiktok_ads', 'staging', count(*), 18, sum(cost) FROM raw_tiktok_ads
UNION ALL SELECT 'int_ads_unified', 'intermediate', all_rows, 24, spend FROM whole
UNION ALL SELECT 'fct_ad_performance', 'marts', all_rows, 42, spend FROM whole
UNION ALL SELECT 'dim_date', 'marts', dates, 11, NULL FROM whole
UNION ALL SELECT 'dim_platform', 'marts', platforms, 5, NULL FROM whole
UNION ALL SELECT 'dim_campaign', 'marts', campaign_count, 11, spend FROM whole
UNION ALL SELECT 'agg_overall', 'marts', 1, 10, spend FROM whole
UNION ALL SELECT 'agg_platform', 'marts', platforms, 26, spend FROM whole
UNION ALL SELECT 'agg_platform_day', 'marts', platform_days, 26, dated_spend FROM whole
UNION ALL SELECT 'agg_campaign', 'marts', campaign_count, 29, spend FROM whole
UNION ALL SELECT 'agg_objective', 'marts', objectives, 10, spend FROM whole
