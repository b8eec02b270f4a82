SELECT platform, ad_date, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions,
       clicks, spend::DOUBLE AS spend, conversions, COLUMNS('^video_'), likes, shares, comments
FROM ad_rows WHERE platform = 'tiktok'
