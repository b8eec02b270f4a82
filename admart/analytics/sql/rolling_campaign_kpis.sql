SELECT DISTINCT platform, campaign_id, ad_date, (sum(spend) OVER brief)::DOUBLE AS spend_7d,
       sum(clicks) OVER brief / nullif(sum(impressions) OVER brief, 0) AS ctr_7d,
       sum(spend) OVER brief / nullif(sum(conversions) OVER brief, 0) AS cpa_7d,
       sum(conversion_value) OVER brief / nullif(sum(spend) OVER brief, 0) AS roas_7d,
       (count(DISTINCT ad_date) OVER long)::INT AS days_28d,
       (sum(spend) OVER long)::DOUBLE AS spend_28d,
       sum(clicks) OVER long / nullif(sum(impressions) OVER long, 0) AS ctr_28d,
       sum(spend) OVER long / nullif(sum(conversions) OVER long, 0) AS cpa_28d,
       sum(conversion_value) OVER long / nullif(sum(spend) OVER long, 0) AS roas_28d
FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL
WINDOW brief AS (PARTITION BY platform, campaign_id ORDER BY ad_date
                 RANGE INTERVAL 6 DAYS PRECEDING),
       long AS (PARTITION BY platform, campaign_id ORDER BY ad_date
                RANGE INTERVAL 27 DAYS PRECEDING)
