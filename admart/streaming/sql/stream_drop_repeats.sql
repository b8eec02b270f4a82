SELECT platform, campaign_id, count(*) AS row_count, sum(spend)::DOUBLE AS spend,
       sum(conversions)::BIGINT AS conversions
FROM (SELECT DISTINCT * FROM ad_rows) GROUP BY ALL
