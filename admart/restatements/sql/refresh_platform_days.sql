SELECT platform, ad_date, sum(spend)::DOUBLE AS spend, sum(conversions)::BIGINT AS conversions,
       sum(spend) / nullif(sum(conversions), 0) AS cpa,
       sum(spend) / nullif(sum(sum(spend)) OVER (PARTITION BY ad_date), 0) AS spend_pct_of_day,
       ad_date IN (SELECT ad_date FROM revisions
                   WHERE usable AND received_at >= '2025-01-01') AS refreshed
FROM merged_rows WHERE ad_date IS NOT NULL GROUP BY platform, ad_date
