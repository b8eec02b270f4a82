-- Sums and ratios at the grain of each rollup. The grain column tells them apart.
WITH summed AS (
    SELECT CASE WHEN grouping(ad_date) = 0 THEN 'platform_day'
                WHEN grouping(campaign_key) = 0 THEN 'campaign'
                WHEN grouping(platform) = 0 THEN 'platform'
                WHEN grouping(week_start) = 0 THEN 'week' ELSE 'objective' END AS grain,
           platform_key, platform, platform_category, date_key, ad_date, week_start, is_weekend,
           campaign_key, campaign_id, campaign_name, campaign_objective,
           count(*) AS row_count, count(DISTINCT ad_group_id) AS ad_group_count,
           sum(COLUMNS(['impressions', 'clicks', 'conversions', 'video_views', 'video_watch_25',
                        'video_watch_100', 'social_engagements']))::BIGINT,
           sum(spend) AS exact_spend, sum(spend)::DOUBLE AS spend,
           sum(conversion_value)::DOUBLE AS conversion_value
    FROM (SELECT *, date_trunc('week', ad_date)::DATE AS week_start,
                 isodow(ad_date) > 5 AS is_weekend,
                 if(platform = 'google', 'Search', 'Social') AS platform_category
          FROM fact_rows)
    GROUP BY GROUPING SETS (
        (platform_key, platform, platform_category),
        (platform_key, platform, date_key, ad_date),
        (campaign_key, platform_key, platform, campaign_id, campaign_name, campaign_objective),
        (campaign_objective),
        (week_start, is_weekend, platform_category, campaign_objective)))
SELECT *, clicks / nullif(impressions, 0) AS ctr, spend / nullif(clicks, 0) AS cpc,
       1000 * spend / nullif(impressions, 0) AS cpm, conversions / nullif(clicks, 0) AS cvr,
       spend / nullif(conversions, 0) AS cpa, conversion_value / nullif(spend, 0) AS roas,
       conversion_value / nullif(conversions, 0) AS aov,
       conversion_value / nullif(clicks, 0) AS revenue_per_click,
       spend / nullif(video_views, 0) AS cpv, video_views / nullif(impressions, 0) AS vtr,
       video_watch_25 / nullif(impressions, 0) AS hook_rate,
       video_watch_100 / nullif(video_watch_25, 0) AS hold_rate,
       video_watch_100 / nullif(video_views, 0) AS video_completion_rate,
       social_engagements / nullif(impressions, 0) AS social_engagement_rate,
       spend / nullif(sum(exact_spend) OVER (PARTITION BY grain, ad_date), 0) AS spend_share
FROM summed
