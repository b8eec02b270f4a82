-- Every revision once, under the common column names.
SELECT DISTINCT *, ad_date IS NOT NULL AND campaign_id || ad_group_id IS NOT NULL AS usable
FROM (
    SELECT 'facebook' AS platform,
           * RENAME (date AS ad_date, ad_set_id AS ad_group_id, ad_set_name AS ad_group_name)
    FROM restated_facebook_ads
    UNION ALL BY NAME
    SELECT 'google' AS platform, * EXCLUDE (ctr, avg_cpc) RENAME (date AS ad_date, cost AS spend)
    FROM restated_google_ads
    UNION ALL BY NAME
    SELECT 'tiktok' AS platform,
           * RENAME (date AS ad_date, adgroup_id AS ad_group_id, adgroup_name AS ad_group_name,
                     cost AS spend)
    FROM restated_tiktok_ads)
