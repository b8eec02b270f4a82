-- Every range rule with the values that break it. A rule without any has one row of nulls.
SELECT limits.metric, v.* EXCLUDE (metric)
FROM (
    SELECT unnest(['impressions', 'clicks', 'spend', 'conversions', 'conversion_value', 'reach',
                   'frequency', 'cpc', 'cpm', 'cpa', 'roas', 'aov', 'revenue_per_click', 'cpv',
                   'social_engagement_rate']) AS metric, 0 AS low, 'infinity'::DOUBLE AS high
    UNION ALL
    SELECT unnest(['ctr', 'cvr', 'vtr', 'hook_rate', 'hold_rate', 'video_completion_rate',
                   'engagement_rate', 'search_impression_share']), 0, 1
    UNION ALL
    SELECT 'quality_score', 1, 10) limits
LEFT JOIN metric_values v ON v.metric = limits.metric AND metric_value NOT BETWEEN low AND high
