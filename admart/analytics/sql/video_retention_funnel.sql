SELECT *, CASE least(keep_25, keep_50, keep_75, keep_100) WHEN keep_25 THEN 25 WHEN keep_50 THEN 50
               WHEN keep_75 THEN 75 WHEN keep_100 THEN 100 END AS weakest_step
FROM (SELECT campaign_id, sum(impressions)::BIGINT AS impressions,
             sum(video_views)::BIGINT AS video_views,
             sum(video_views) / nullif(sum(impressions), 0) AS vtr,
             sum(video_watch_25) / nullif(sum(video_views), 0) AS keep_25,
             sum(video_watch_50) / nullif(sum(video_watch_25), 0) AS keep_50,
             sum(video_watch_75) / nullif(sum(video_watch_50), 0) AS keep_75,
             sum(video_watch_100) / nullif(sum(video_watch_75), 0) AS keep_100,
             coalesce(sum(cost), 0) / nullif(sum(video_watch_100), 0) AS cost_per_completion
      FROM raw_tiktok_ads WHERE COLUMNS('^(campaign_id|impressions|video_.*)$') IS NOT NULL
      GROUP BY campaign_id)
