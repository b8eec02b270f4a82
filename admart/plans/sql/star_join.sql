SELECT platform, if(platform = 'google', 'Search', 'Social') AS platform_category,
       platform = 'google' AS reports_revenue, ad_date, year(ad_date)::INT AS year,
       month(ad_date)::INT AS month, week(ad_date)::INT AS week_of_year,
       isodow(ad_date) > 5 AS is_weekend, campaign_id, campaign_name, campaign_objective,
       ad_group_id, impressions, clicks, spend::DOUBLE AS spend, conversions,
       conversion_value::DOUBLE AS conversion_value
FROM fact_rows
