WITH sides AS (
    SELECT *, max(campaign_name) OVER (PARTITION BY side, platform, campaign_id) AS greatest_name,
           platform || '-' || coalesce(campaign_id, '_null_') AS campaign_text,
           strftime(ad_date, '%Y%m%d') AS date_text
    FROM (SELECT 'old' AS side, * FROM ad_rows UNION ALL BY NAME
          SELECT 'new' AS side, * FROM merged_rows)),
summed AS (
    SELECT CASE WHEN grouping(date_text) = 0 THEN 'agg_platform_day'
                WHEN grouping(campaign_text) = 0 THEN 'agg_campaign'
                WHEN grouping(platform) = 0 THEN 'agg_platform'
                WHEN grouping(objective) = 0 THEN 'agg_objective' ELSE 'agg_overall' END AS mart,
           side, platform, date_text, campaign_text, objective, sum(spend) AS spend,
           (sum(impressions), sum(clicks), sum(conversions), sum(conversion_value)) AS core,
           (sum(video_views), sum(coalesce(list_sum([likes, shares, comments]), 0))) AS media,
           (campaign_id, max(greatest_name), count(DISTINCT ad_group_id)) AS described,
           (min(ad_date), max(ad_date), sum(conversions)) AS lifetime
    -- A revision can bring a name that no raw row has, so the keyword rules are applied here.
    FROM (SELECT *, lower(greatest_name) AS lowered, CASE
              WHEN regexp_matches(lowered, 'retarget|remarket|conversion|shopping')
                  THEN 'Conversion'
              WHEN regexp_matches(lowered, 'video|influencer|collab') THEN 'Engagement'
              WHEN regexp_matches(lowered, 'aware|brand') THEN 'Awareness'
              WHEN regexp_matches(lowered, 'traffic|search|generic|drive') THEN 'Traffic'
              ELSE 'Other' END AS objective
          FROM sides)
    GROUP BY side, GROUPING SETS ((platform, date_text), (platform, campaign_id, campaign_text),
                                  (platform), (objective), ())),
mart_rows AS (
    SELECT 'fct_ad_performance' AS mart, side,
           md5(platform || '-' || coalesce(ad_date::TEXT, '_null_') || '-'
               || coalesce(campaign_id, '_null_') || '-' || coalesce(ad_group_id, '_null_'))
               AS row_key,
           spend,
           (campaign_text, ad_group_id, ad_group_name, impressions, clicks, conversions,
            conversion_value, video_views, reach, frequency, engagement_rate, video_watch_25,
            video_watch_50, video_watch_75, video_watch_100, likes, shares, comments,
            quality_score, search_impression_share)::TEXT AS rest
    FROM sides
    UNION ALL SELECT DISTINCT 'dim_date', side, coalesce(date_text, '_null_'), NULL, '' FROM sides
    UNION ALL SELECT DISTINCT 'dim_platform', side, platform, NULL, '' FROM sides
    UNION ALL
    SELECT 'dim_campaign', side, md5(campaign_text), spend, (described, lifetime)::TEXT
    FROM summed WHERE mart = 'agg_campaign'
    UNION ALL
    SELECT mart, side,
           coalesce(md5(campaign_text), platform || '-' || date_text, platform, objective),
           spend,
           CASE mart WHEN 'agg_campaign' THEN (core, media, described)::TEXT
                     WHEN 'agg_objective' THEN core::TEXT ELSE (core, media)::TEXT END
    FROM summed
    WHERE mart <> 'agg_overall' AND (mart <> 'agg_platform_day' OR date_text IS NOT NULL)
    UNION ALL
    SELECT 'agg_overall', side, 'ALL', spend, coalesce(core::TEXT, '(NULL, NULL, NULL, NULL)')
    FROM (VALUES ('old'), ('new')) each_side(side)
    LEFT JOIN (SELECT * FROM summed WHERE mart = 'agg_overall') USING (side))
SELECT mart, row_key,
       CASE WHEN count_if(side = 'old') = 0 THEN 'added'
            WHEN count_if(side = 'new') = 0 THEN 'removed' ELSE 'changed' END AS change_type,
       count(*) FILTER (side = 'old') AS old_rows, count(*) FILTER (side = 'new') AS new_rows,
       (sum(spend) FILTER (side = 'old'))::DOUBLE AS old_spend,
       (sum(spend) FILTER (side = 'new'))::DOUBLE AS new_spend
FROM mart_rows
GROUP BY mart, row_key
HAVING list_sort(list((spend, rest)) FILTER (side = 'old'))
       IS DISTINCT FROM list_sort(list((spend, rest)) FILTER (side = 'new'))
