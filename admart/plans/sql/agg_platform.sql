SELECT platform_key, platform, platform_category, platform <> 'google' AS is_video_platform,
       platform = 'google' AS reports_revenue, impressions, clicks, spend, conversions,
       conversion_value, video_views, social_engagements, ctr, cpc, cpm, cvr, cpa, roas, aov, cpv,
       vtr, COLUMNS('_rate$'), spend_share AS spend_pct_of_total
FROM rollup_rows WHERE grain = 'platform'
