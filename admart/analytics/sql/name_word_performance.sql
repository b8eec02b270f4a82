WITH totals AS (
    SELECT platform, campaign_id, campaign_name, campaign_objective = 'Other' AS unclassified,
           coalesce(sum(spend), 0) AS spend, coalesce(sum(conversions), 0) AS conversions
    FROM fact_rows WHERE campaign_id IS NOT NULL GROUP BY ALL)
SELECT word, count(*) AS campaign_count, sum(spend)::DOUBLE AS spend,
       sum(conversions)::BIGINT AS conversions, sum(spend) / nullif(sum(conversions), 0) AS cpa,
       count(*) FILTER (unclassified) AS unclassified_campaigns,
       sum(if(unclassified, spend, 0))::DOUBLE AS unclassified_spend
FROM (SELECT DISTINCT *, unnest(regexp_extract_all(lower(campaign_name), '\p{L}+')) AS word
      FROM totals)
GROUP BY word
