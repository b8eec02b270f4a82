SELECT platform_key, date_key, platform, ad_date, impressions, clicks, spend, conversions,
       conversion_value, video_views, social_engagements, ctr, cpc, cpm, cvr, cpa, roas, aov,
       revenue_per_click, cpv, vtr, COLUMNS('_rate$'), spend_share AS spend_pct_of_day
FROM rollup_rows WHERE grain = 'platform_day' AND ad_date IS NOT NULL
