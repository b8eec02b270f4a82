SELECT coalesce(feed, 'ALL') AS platform, coalesce(objective, 'ALL') AS campaign_objective,
       coalesce(month_label, 'ALL') AS ad_month, count(DISTINCT campaign) AS campaign_count,
       sum(spend)::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr,
       sum(spend) / nullif(sum(conversions), 0) AS cpa,
       sum(conversion_value) / nullif(sum(spend), 0) AS roas
FROM (SELECT *, platform AS feed, campaign_objective AS objective,
             (platform, campaign_id) AS campaign,
             coalesce(strftime(ad_date, '%Y-%m'), 'undated') AS month_label
      FROM fact_rows)
GROUP BY CUBE (feed, objective, month_label) HAVING count(*) > 0
