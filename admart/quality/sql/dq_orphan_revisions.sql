SELECT platform, revision_id, 'dim_campaign' AS missing_in, ad_date, campaign_id
FROM revisions ANTI JOIN ad_rows USING (platform, campaign_id) WHERE campaign_id IS NOT NULL
UNION ALL
SELECT platform, revision_id, 'dim_date', ad_date, campaign_id
FROM revisions ANTI JOIN ad_rows USING (ad_date) WHERE ad_date IS NOT NULL
