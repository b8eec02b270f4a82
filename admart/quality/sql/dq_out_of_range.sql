SELECT platform, ad_date, campaign_id, ad_group_id, metric, metric_value
FROM range_breaches WHERE metric_value IS NOT NULL
