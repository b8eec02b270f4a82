-- One row per raw row and metric.
SELECT platform, ad_date, campaign_id, ad_group_id, metric, metric_value
FROM (
    SELECT platform, ad_date, campaign_id, ad_group_id,
           COLUMNS(* EXCLUDE (
               platform, ad_date, campaign_id, ad_group_id, ad_group_name, campaign_name,
               campaign_objective, platform_key, campaign_key, ad_performance_key, date_key,
               reported_ctr, reported_cpc))::DOUBLE
    FROM fact_rows)
UNPIVOT INCLUDE NULLS (
    metric_value FOR metric IN (COLUMNS(* EXCLUDE (platform, ad_date, campaign_id, ad_group_id))))
