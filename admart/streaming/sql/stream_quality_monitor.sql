SELECT platform, ad_date, count(*) AS row_count, count(*) FILTER (lacking) AS missing_rows,
       count(*) FILTER (negative) AS negative_rows, count(*) FILTER (rising) AS funnel_rows,
       count(*) FILTER (lacking OR negative OR rising) AS faulty_rows,
       faulty_rows * 50 > row_count AS alert
FROM (SELECT *, ad_date IS NULL OR campaign_id IS NULL OR ad_group_id IS NULL OR impressions IS NULL
                OR clicks IS NULL OR spend IS NULL OR conversions IS NULL AS lacking,
             least(impressions, clicks, spend, conversions) < 0 AS negative,
             conversions > clicks OR greatest(clicks, reach, video_views) > impressions
                OR video_watch_25 > video_views OR video_watch_50 > video_watch_25
                OR video_watch_75 > video_watch_50 OR video_watch_100 > video_watch_75 AS rising
      FROM ad_rows)
GROUP BY platform, ad_date
