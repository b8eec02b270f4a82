-- One row per raw row and funnel rule, with the two values that the rule compares.
SELECT platform, ad_date, campaign_id, ad_group_id, step[1] AS left_column, step[2] AS right_column,
       step[3] AS left_value, step[4] AS right_value
FROM (
    SELECT *, unnest([
        ('conversions', 'clicks', conversions, clicks),
        ('clicks', 'impressions', clicks, impressions),
        ('reach', 'impressions', reach, impressions),
        ('video_watch_100', 'video_watch_75', video_watch_100, video_watch_75),
        ('video_watch_75', 'video_watch_50', video_watch_75, video_watch_50),
        ('video_watch_50', 'video_watch_25', video_watch_50, video_watch_25),
        ('video_watch_25', 'video_views', video_watch_25, video_views),
        ('video_views', 'impressions', video_views, impressions)]) AS step
    FROM ad_rows)
