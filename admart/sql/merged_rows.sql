-- The raw rows after each grain's latest revision has replaced them.
WITH winners AS (
    SELECT * FROM revisions WHERE usable
    QUALIFY row_number() OVER (PARTITION BY platform, ad_date, campaign_id, ad_group_id
                               ORDER BY received_at DESC, revision_id DESC) = 1)
SELECT *, 'kept' AS merge_action
FROM ad_rows ANTI JOIN winners USING (platform, ad_date, campaign_id, ad_group_id)
UNION ALL BY NAME
SELECT *, 'updated' AS merge_action
FROM winners SEMI JOIN ad_rows USING (platform, ad_date, campaign_id, ad_group_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS merge_action
FROM winners ANTI JOIN ad_rows USING (platform, ad_date, campaign_id, ad_group_id)
