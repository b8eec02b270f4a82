SELECT sum(spend)::DOUBLE AS total_spend, sum(conversions)::BIGINT AS total_conversions,
       sum(impressions)::BIGINT AS total_impressions, sum(clicks)::BIGINT AS total_clicks,
       sum(conversion_value)::DOUBLE AS total_revenue,
       total_spend / nullif(total_conversions, 0) AS blended_cpa,
       total_clicks / nullif(total_impressions, 0) AS blended_ctr,
       total_spend / nullif(total_clicks, 0) AS blended_cpc,
       sum(if(platform = 'google', conversion_value, 0))
           / nullif(sum(if(platform = 'google', spend, 0)), 0) AS google_roas,
       total_revenue / nullif(total_spend, 0) AS blended_roas
FROM ad_rows
