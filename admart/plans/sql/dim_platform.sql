SELECT DISTINCT md5(platform) AS platform_key, platform,
       if(platform = 'google', 'Search', 'Social') AS platform_category,
       platform <> 'google' AS is_video_platform, platform = 'google' AS reports_revenue
FROM ad_rows
