SELECT platform, ad_date, campaign_id, ad_group_id, spend::DOUBLE AS spend,
       coalesce(fault, if(count(*) OVER same_key > 1, 'conflict', NULL)) AS reason
FROM (SELECT DISTINCT * FROM row_faults)
WINDOW same_key AS (PARTITION BY platform, ad_date, campaign_id || '-' || ad_group_id)
QUALIFY reason IS NOT NULL
