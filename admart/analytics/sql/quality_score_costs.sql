SELECT month_start, score, count(*) AS row_count, sum(cost)::DOUBLE AS spend,
       sum(clicks) / nullif(sum(impressions), 0) AS ctr, spend / nullif(sum(clicks), 0) AS cpc,
       spend / nullif(sum(conversions), 0) AS cpa, sum(conversion_value) / nullif(spend, 0) AS roas,
       spend / nullif(sum(sum(cost)) OVER (PARTITION BY month_start), 0) AS spend_share
FROM (SELECT *, date_trunc('month', date)::DATE AS month_start,
             if(quality_score BETWEEN 1 AND 10, quality_score, 0)::INT AS score
      FROM raw_google_ads WHERE date IS NOT NULL)
GROUP BY month_start, score
