SELECT platform, ad_date, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions,
       clicks, spend::DOUBLE AS spend, conversions, video_views, reach, frequency, engagement_rate
FROM ad_rows WHERE platform = 'facebook'
