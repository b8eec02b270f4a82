SELECT ad_performance_key, count(*) AS row_count,
       count(DISTINCT (platform, ad_date, campaign_id, ad_group_id)) AS grain_count,
       grain_count > 1 AS is_collision
FROM fact_rows GROUP BY ad_performance_key HAVING count(*) > 1
