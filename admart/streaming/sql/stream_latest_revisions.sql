SELECT platform, ad_date, campaign_id, ad_group_id, revision_id,
       count(*) OVER grain AS revision_count,
       impressions, clicks, spend::DOUBLE AS spend, conversions
FROM revisions WHERE usable
WINDOW grain AS (PARTITION BY platform, ad_date, campaign_id, ad_group_id)
QUALIFY row_number() OVER (grain ORDER BY received_at DESC, revision_id DESC) = 1
