WITH launched AS (
    SELECT *, min(ad_date) OVER (PARTITION BY platform, campaign_id, ad_group_id) AS launch
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_group_id IS NOT NULL),
aged AS (
    SELECT *, date_trunc('month', launch)::DATE AS cohort_month,
           ((ad_date - launch) // 7)::INT AS age_week
    FROM launched),
sizes AS (
    SELECT platform, cohort_month, count(DISTINCT (campaign_id, ad_group_id)) AS cohort_size
    FROM aged GROUP BY ALL)
SELECT platform, cohort_month, age_week, cohort_size,
       count(DISTINCT (campaign_id, ad_group_id)) AS active_ad_groups, sum(spend)::DOUBLE AS spend,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr,
       sum(spend) / nullif(sum(conversions), 0) AS cpa
FROM aged JOIN sizes USING (platform, cohort_month) GROUP BY ALL
