SELECT * FROM (
    SELECT platform, ad_date, campaign_id, ad_group_id, unnest([
        if(ad_date IS NULL, 'ad_date', NULL), if(campaign_id IS NULL, 'campaign_id', NULL),
        if(ad_group_id IS NULL, 'ad_group_id', NULL), if(impressions IS NULL, 'impressions', NULL),
        if(clicks IS NULL, 'clicks', NULL), if(spend IS NULL, 'spend', NULL),
        if(conversions IS NULL, 'conversions', NULL)]) AS column_name
    FROM ad_rows)
WHERE column_name IS NOT NULL
