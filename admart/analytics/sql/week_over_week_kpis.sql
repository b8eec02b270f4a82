WITH weeks AS (
    SELECT platform, campaign_id, ad_group_id, date_trunc('week', ad_date)::DATE AS week_start,
           sum(spend)::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
           sum(spend) / nullif(sum(conversions), 0) AS cpa
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_group_id IS NOT NULL
    GROUP BY ALL)
SELECT *, spend / nullif(previous_spend, 0) AS spend_ratio,
       cpa / nullif(previous_cpa, 0) AS cpa_ratio
FROM weeks
LEFT JOIN (SELECT platform, campaign_id, ad_group_id, week_start + 7 AS week_start,
                  spend AS previous_spend, cpa AS previous_cpa
           FROM weeks) USING (platform, campaign_id, ad_group_id, week_start)
