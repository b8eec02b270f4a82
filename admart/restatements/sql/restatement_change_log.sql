WITH originals AS (
    SELECT platform, ad_date, campaign_id, ad_group_id, count(*) AS raw_rows,
           sum(spend) AS raw_spend, sum(conversions) AS raw_conversions
    FROM ad_rows GROUP BY ALL),
versions AS (
    SELECT *, row_number() OVER history AS version_no,
           lead(received_at) OVER history AS superseded_at,
           lag(spend::DECIMAL(38, 4), 1, raw_spend) OVER history AS spend_before,
           lag(conversions::HUGEINT, 1, raw_conversions) OVER history AS conversions_before
    FROM revisions LEFT JOIN originals USING (platform, ad_date, campaign_id, ad_group_id)
    WHERE usable
    WINDOW history AS (PARTITION BY platform, ad_date, campaign_id, ad_group_id
                       ORDER BY received_at, revision_id))
SELECT platform, revision_id, ad_date, campaign_id, ad_group_id, version_no::INT AS version_no,
       received_at, superseded_at,
       CASE WHEN version_no = 1 AND raw_rows IS NULL THEN 'insert'
            WHEN spend IS NOT DISTINCT FROM spend_before
                 AND conversions IS NOT DISTINCT FROM conversions_before THEN 'unchanged'
            ELSE 'update' END AS change_type,
       spend_before::DOUBLE AS previous_spend, spend::DOUBLE AS spend,
       conversions_before::BIGINT AS previous_conversions, conversions
FROM versions
