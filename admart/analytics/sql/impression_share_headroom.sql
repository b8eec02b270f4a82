SELECT campaign_id, sum(impressions)::BIGINT AS impressions,
       sum(coalesce(cost, 0))::DOUBLE AS spend,
       sum(coalesce(conversions, 0))::BIGINT AS conversions,
       sum(impressions / search_impression_share) AS eligible_impressions,
       sum(impressions) / eligible_impressions AS impression_share,
       sum(coalesce(cost, 0) / search_impression_share) AS full_share_spend,
       sum(coalesce(conversions, 0) / search_impression_share) AS full_share_conversions,
       weighted_avg(if(quality_score BETWEEN 1 AND 10, quality_score, NULL), impressions::DOUBLE)
           AS weighted_quality_score
FROM raw_google_ads
WHERE campaign_id IS NOT NULL AND impressions > 0 AND search_impression_share > 0
  AND search_impression_share <= 1 AND NOT isnan(search_impression_share)
GROUP BY campaign_id
