-- The failures that each of the 111 checks must find on rightly built marts.
WITH layers AS (
    SELECT 'stg_' || platform || '_ads' AS relation, platform
    FROM unnest(['facebook', 'google', 'tiktok']) feeds(platform)
    UNION ALL
    SELECT 'int_ads_unified', unnest(['facebook', 'google', 'tiktok'])),
layer_counts AS (
    SELECT relation, count(r.platform) - count(ad_date) AS no_date,
           count(r.platform) - count(campaign_id) AS no_campaign,
           count(r.platform) - count(ad_group_id) AS no_ad_group,
           count(*) FILTER (spend < 0) AS low_spend,
           count(*) FILTER (impressions < 0) AS low_impressions,
           count(*) FILTER (conversion_value < 0) AS low_value,
           count(*) FILTER (copy_no = 2) AS repeated
    FROM layers
    LEFT JOIN (SELECT *, row_number() OVER (PARTITION BY platform, ad_date, campaign_id,
                                            ad_group_id) AS copy_no
               FROM ad_rows) r ON r.platform = layers.platform
    GROUP BY relation),
listed AS (
    SELECT relation, [
        ('not_null', 'platform', 0), ('not_null', 'ad_date', no_date),
        ('not_null', 'campaign_id', no_campaign), ('not_null', 'ad_group_id', no_ad_group),
        ('unique_grain', 'grain', repeated), ('accepted_values', 'platform', 0),
        ('range', 'spend', low_spend)] AS results
    FROM layer_counts
    UNION ALL
    SELECT replace(relation, 'stg', 'raw'), [
        ('not_null', 'date', no_date), ('not_null', 'campaign_id', no_campaign),
        ('not_null', CASE relation WHEN 'stg_facebook_ads' THEN 'ad_set_id'
                                   WHEN 'stg_google_ads' THEN 'ad_group_id'
                                   ELSE 'adgroup_id' END, no_ad_group)]
    FROM layer_counts WHERE relation LIKE 'stg%'
    UNION ALL
    SELECT relation, [('range', 'impressions', low_impressions)]
    FROM layer_counts WHERE relation = 'stg_facebook_ads'
    UNION ALL
    SELECT relation, [('range', 'conversion_value', low_value)]
    FROM layer_counts WHERE relation = 'stg_google_ads'
    UNION ALL
    SELECT 'fct_ad_performance', [
        ('not_null', 'ad_performance_key', 0), ('not_null', 'platform_key', 0),
        ('not_null', 'campaign_key', 0), ('not_null', 'date_key', no_date),
        ('unique_grain', 'grain', repeated), ('relationship', 'date_key', 0),
        ('relationship', 'platform_key', 0), ('relationship', 'campaign_key', 0)]
    FROM layer_counts WHERE relation = 'int_ads_unified'
    UNION ALL
    SELECT 'fct_ad_performance', [
        ('not_null', 'impressions', count(*) - count(impressions)),
        ('not_null', 'clicks', count(*) - count(clicks)),
        ('not_null', 'spend', count(*) - count(spend)),
        ('not_null', 'conversions', count(*) - count(conversions))]
    FROM ad_rows
    UNION ALL
    SELECT 'fct_ad_performance', [('unique', 'ad_performance_key', count(*))]
    FROM (SELECT 1 FROM fact_rows GROUP BY ad_performance_key HAVING count(*) > 1)
    UNION ALL
    SELECT 'fct_ad_performance', [('range', metric, count(metric_value))]
    FROM range_breaches GROUP BY metric
    UNION ALL
    SELECT 'fct_ad_performance', [('funnel', step, count(*) FILTER (left_value > right_value))]
    FROM unnest(['conversions', 'clicks', 'reach', 'video_watch_100', 'video_watch_75',
                 'video_watch_50', 'video_watch_25', 'video_views']) steps(step)
    LEFT JOIN funnel_steps ON step = left_column
    GROUP BY step
    UNION ALL
    SELECT 'dim_date', [
        ('not_null', 'date_key', least(no_date, 1)), ('not_null', 'full_date', least(no_date, 1)),
        ('unique', 'date_key', 0)]
    FROM layer_counts WHERE relation = 'int_ads_unified'
    UNION ALL
    SELECT 'agg_overall', [
        ('not_null', 'total_spend', (count(spend) = 0)::INT),
        ('not_null', 'total_conversions', (count(conversions) = 0)::INT)]
    FROM ad_rows
    UNION ALL
    SELECT relation, [('not_null', subject, 0), ('unique', subject, 0)]
    FROM (VALUES ('dim_platform', 'platform_key'), ('dim_campaign', 'campaign_key'),
                 ('agg_platform', 'platform_key'), ('agg_campaign', 'campaign_key'),
                 ('agg_objective', 'campaign_objective')) primary_keys(relation, subject)
    UNION ALL
    SELECT unnest(['dim_platform', 'dim_campaign', 'agg_platform']),
           [('not_null', 'platform', 0), ('accepted_values', 'platform', 0)]
    UNION ALL
    SELECT unnest(['dim_campaign', 'agg_objective']), [('accepted_values', 'campaign_objective', 0)]
    UNION ALL
    SELECT 'dim_campaign', [('relationship', 'platform_key', 0)]
    UNION ALL
    SELECT 'agg_platform_day', [
        ('not_null', 'platform_key', 0), ('not_null', 'date_key', 0), ('unique_grain', 'grain', 0)])
SELECT relation, result[1] AS check_type, result[2] AS subject, result[3]::BIGINT AS failures,
       result[3] = 0 AS passed
FROM (SELECT relation, unnest(results) AS result FROM listed)
