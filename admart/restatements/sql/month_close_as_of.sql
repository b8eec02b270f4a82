WITH in_time AS (
    SELECT * FROM revisions WHERE usable AND received_at < last_day(ad_date) + 4
    QUALIFY row_number() OVER (PARTITION BY platform, ad_date, campaign_id, ad_group_id
                               ORDER BY received_at DESC, revision_id DESC) = 1),
states AS (
    SELECT 'first' AS state, platform, ad_date, spend, conversions FROM ad_rows
    UNION ALL
    SELECT 'closed', platform, ad_date, spend, conversions
    FROM ad_rows ANTI JOIN in_time USING (platform, ad_date, campaign_id, ad_group_id)
    UNION ALL
    SELECT 'closed', platform, ad_date, spend, conversions FROM in_time
    UNION ALL
    SELECT 'final', platform, ad_date, spend, conversions FROM merged_rows)
SELECT platform, date_trunc('month', ad_date)::DATE AS month_start,
       coalesce(sum(spend) FILTER (state = 'first'), 0)::DOUBLE AS first_spend,
       coalesce(sum(spend) FILTER (state = 'closed'), 0)::DOUBLE AS closed_spend,
       coalesce(sum(spend) FILTER (state = 'final'), 0)::DOUBLE AS final_spend,
       coalesce(sum(conversions) FILTER (state = 'first'), 0)::BIGINT AS first_conversions,
       coalesce(sum(conversions) FILTER (state = 'closed'), 0)::BIGINT AS closed_conversions,
       coalesce(sum(conversions) FILTER (state = 'final'), 0)::BIGINT AS final_conversions
FROM states WHERE ad_date IS NOT NULL GROUP BY ALL
