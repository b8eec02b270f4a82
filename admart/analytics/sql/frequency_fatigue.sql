SELECT least(impressions // reach, 6)::INT AS frequency_band, count(*) AS row_count,
       count(DISTINCT (campaign_id, ad_set_id)) AS ad_set_count,
       sum(impressions)::BIGINT AS impressions, sum(clicks)::BIGINT AS clicks,
       sum(clicks) / sum(impressions) AS ctr, sum(impressions * norm) AS expected_clicks,
       sum(clicks) / nullif(expected_clicks, 0) AS ctr_lift
FROM (SELECT *, sum(clicks) OVER ad_set / sum(impressions) OVER ad_set AS norm
      FROM raw_facebook_ads
      WHERE campaign_id IS NOT NULL AND ad_set_id IS NOT NULL AND reach > 0
        AND reach <= impressions AND clicks BETWEEN 0 AND impressions
      WINDOW ad_set AS (PARTITION BY campaign_id, ad_set_id))
GROUP BY frequency_band
