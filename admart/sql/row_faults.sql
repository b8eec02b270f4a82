-- Every raw row with the first fault that it has by itself.
SELECT * EXCLUDE (measures, watched),
       CASE WHEN ad_date IS NULL OR campaign_id IS NULL OR ad_group_id IS NULL
                 OR impressions IS NULL OR clicks IS NULL OR spend IS NULL OR conversions IS NULL
            THEN 'missing'
            WHEN list_min(measures) < 0 OR isnan(list_max(measures)) OR engagement_rate > 1
                 OR search_impression_share > 1 OR quality_score NOT BETWEEN 1 AND 10
            THEN 'range'
            WHEN conversions > clicks OR clicks > impressions OR reach > impressions
                 OR watched <> list_reverse_sort(watched)
            THEN 'funnel' END AS fault
FROM (
    SELECT *,
           [frequency, engagement_rate, search_impression_share, impressions, clicks, spend,
            conversions, conversion_value, video_views, reach, video_watch_25, video_watch_50,
            video_watch_75, video_watch_100, likes, shares, comments] AS measures,
           [step FOR step IN [impressions, video_views, video_watch_25, video_watch_50,
                              video_watch_75, video_watch_100] IF step IS NOT NULL] AS watched
    FROM ad_rows)
