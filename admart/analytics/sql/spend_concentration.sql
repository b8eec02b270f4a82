WITH totals AS (
    SELECT platform, campaign_id, ad_group_id, sum(spend) AS paid,
           coalesce(sum(conversions), 0) AS won
    FROM ad_rows WHERE campaign_id IS NOT NULL AND ad_group_id IS NOT NULL
    GROUP BY ALL HAVING paid > 0)
SELECT platform, campaign_id, ad_group_id, paid::DOUBLE AS spend,
       row_number() OVER ranking AS spend_rank,
       sum(paid) OVER ranking / sum(paid) OVER () AS running_spend_share,
       sum(won) OVER ranking / nullif(sum(won) OVER (), 0) AS running_conversion_share,
       CASE WHEN sum(paid) OVER ranking - paid < 0.80 * sum(paid) OVER () THEN 'A'
            WHEN sum(paid) OVER ranking - paid < 0.95 * sum(paid) OVER () THEN 'B'
            ELSE 'C' END AS tier
FROM totals WINDOW ranking AS (ORDER BY paid DESC, platform, campaign_id, ad_group_id)
