SELECT platform, ad_date, campaign_id, campaign_name, ad_group_id, ad_group_name, impressions,
       clicks, spend::DOUBLE AS spend, conversions, conversion_value::DOUBLE AS conversion_value,
       quality_score, search_impression_share
FROM ad_rows WHERE platform = 'google'
