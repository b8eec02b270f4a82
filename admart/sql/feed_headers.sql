-- Each feed's columns in file order, and a letter for each: date, text, count, money or rate.
SELECT 'facebook' AS platform, 'dttttccmccrcr' AS kinds,
       ['date', 'campaign_id', 'campaign_name', 'ad_set_id', 'ad_set_name', 'impressions', 'clicks',
        'spend', 'conversions', 'video_views', 'engagement_rate', 'reach', 'frequency'] AS expected
UNION ALL
SELECT 'google', 'dttttccmcmrrcr',
       ['date', 'campaign_id', 'campaign_name', 'ad_group_id', 'ad_group_name', 'impressions',
        'clicks', 'cost', 'conversions', 'conversion_value', 'ctr', 'avg_cpc', 'quality_score',
        'search_impression_share']
UNION ALL
SELECT 'tiktok', 'dttttccmccccccccc',
       ['date', 'campaign_id', 'campaign_name', 'adgroup_id', 'adgroup_name', 'impressions',
        'clicks', 'cost', 'conversions', 'video_views', 'video_watch_25', 'video_watch_50',
        'video_watch_75', 'video_watch_100', 'likes', 'shares', 'comments']
