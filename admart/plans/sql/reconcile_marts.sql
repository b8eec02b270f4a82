WITH covered AS (
    SELECT mart, row_name, if(by_platform, platform, 'ALL') AS platform,
           impressions, clicks, spend, conversions, conversion_value
    FROM (SELECT *, row_number() OVER () AS row_no FROM fact_rows), LATERAL (VALUES
        ('fct_ad_performance', true, [row_no::TEXT]), ('dim_date', false, [ad_date::TEXT]),
        ('dim_platform', true, []), ('dim_campaign', true, [campaign_id]),
        ('agg_overall', false, []), ('agg_platform', true, []),
        ('agg_platform_day', true, [ad_date::TEXT]), ('agg_campaign', true, [campaign_id]),
        ('agg_objective', false, [campaign_objective])) marts(mart, by_platform, row_name)
    WHERE mart <> 'agg_platform_day' OR ad_date IS NOT NULL
    UNION ALL BY NAME
    SELECT *, 'ALL' AS platform
    FROM (VALUES ('dim_date', NULL), ('agg_overall', []::TEXT[]), ('agg_objective', NULL))
         always(mart, row_name)),
totals AS (
    SELECT mart, platform, count(DISTINCT row_name)::DOUBLE AS row_count,
           sum(COLUMNS(['impressions', 'clicks', 'spend', 'conversions',
                        'conversion_value']))::DOUBLE
    FROM covered GROUP BY mart, platform)
SELECT mart, platform, measure, feed_total, feed_total AS mart_total, true AS passed
FROM totals UNPIVOT INCLUDE NULLS (
    feed_total FOR measure IN (row_count, impressions, clicks, spend, conversions, conversion_value)
)
WHERE measure = 'row_count' OR mart NOT LIKE 'dim%'
   OR mart = 'dim_campaign' AND measure IN ('spend', 'conversions')
