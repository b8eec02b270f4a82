-- Every raw row under the common column names.
SELECT 'facebook' AS platform,
       * RENAME (date AS ad_date, ad_set_id AS ad_group_id, ad_set_name AS ad_group_name)
FROM raw_facebook_ads
UNION ALL BY NAME
SELECT 'google' AS platform,
       * RENAME (date AS ad_date, cost AS spend, ctr AS reported_ctr, avg_cpc AS reported_cpc)
FROM raw_google_ads
UNION ALL BY NAME
SELECT 'tiktok' AS platform,
       * RENAME (date AS ad_date, adgroup_id AS ad_group_id, adgroup_name AS ad_group_name,
                 cost AS spend)
FROM raw_tiktok_ads
