SELECT ad_performance_key, date_key, platform_key, campaign_key, ad_group_id, ad_group_name,
       impressions, clicks, spend::DOUBLE AS spend, conversions,
       conversion_value::DOUBLE AS conversion_value, ctr, cpc, cpm, cvr, cpa, roas, aov,
       revenue_per_click, video_views, cpv, vtr, hook_rate, hold_rate, COLUMNS('^video_.*_rate$'),
       reach, frequency, engagement_rate, social_engagement_rate, COLUMNS('^video_watch_\d+$'),
       likes, shares, comments, social_engagements, quality_score, search_impression_share
FROM fact_rows
