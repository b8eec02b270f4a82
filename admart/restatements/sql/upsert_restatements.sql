SELECT platform, ad_date, campaign_id, ad_group_id, merge_action, revision_id, impressions, clicks,
       spend::DOUBLE AS spend, conversions, conversion_value::DOUBLE AS conversion_value,
       spend / nullif(conversions, 0) AS cpa
FROM merged_rows
