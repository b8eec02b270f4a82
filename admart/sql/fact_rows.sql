-- Every raw row with its keys, its ratios and its campaign's name and objective.
SELECT r.* EXCLUDE (campaign_name), c.campaign_name, c.campaign_objective,
       md5(r.platform) AS platform_key,
       md5(r.platform || '-' || coalesce(r.campaign_id, '_null_')) AS campaign_key,
       md5(r.platform || '-' || coalesce(ad_date::TEXT, '_null_') || '-'
           || coalesce(r.campaign_id, '_null_') || '-'
           || coalesce(ad_group_id, '_null_')) AS ad_performance_key,
       strftime(ad_date, '%Y%m%d')::INT AS date_key,
       coalesce(list_sum([likes, shares, comments]), 0)::BIGINT AS social_engagements,
       clicks / nullif(impressions, 0) AS ctr,
       spend / nullif(clicks, 0) AS cpc,
       1000 * spend::DOUBLE / nullif(impressions, 0) AS cpm,
       conversions / nullif(clicks, 0) AS cvr,
       spend / nullif(conversions, 0) AS cpa,
       conversion_value / nullif(spend, 0) AS roas,
       conversion_value / nullif(conversions, 0) AS aov,
       conversion_value / nullif(clicks, 0) AS revenue_per_click,
       spend / nullif(video_views, 0) AS cpv,
       video_views / nullif(impressions, 0) AS vtr,
       video_watch_25 / nullif(impressions, 0) AS hook_rate,
       video_watch_100 / nullif(video_watch_25, 0) AS hold_rate,
       video_watch_25 / nullif(video_views, 0) AS video_watch_25_rate,
       video_watch_50 / nullif(video_views, 0) AS video_watch_50_rate,
       video_watch_75 / nullif(video_views, 0) AS video_watch_75_rate,
       video_watch_100 / nullif(video_views, 0) AS video_completion_rate,
       social_engagements / nullif(impressions, 0) AS social_engagement_rate
FROM ad_rows r
JOIN campaigns c ON r.platform = c.platform AND r.campaign_id IS NOT DISTINCT FROM c.campaign_id
