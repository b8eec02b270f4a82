SELECT campaign_key, platform_key, platform, campaign_id, campaign_name, campaign_objective,
       ad_group_count, impressions, clicks, spend, conversions, conversion_value, video_views,
       social_engagements, ctr, cpc, cpm, cvr, cpa, roas, aov, revenue_per_click, cpv, vtr,
       COLUMNS('_rate$'), spend_share AS spend_pct_of_total
FROM rollup_rows WHERE grain = 'campaign'
