WITH totals AS (
    SELECT trim(regexp_replace(lower(campaign_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS match_name,
           platform, count(DISTINCT campaign_id) AS campaign_count,
           coalesce(sum(spend), 0) AS spend, coalesce(sum(conversions), 0)::BIGINT AS conversions
    FROM fact_rows WHERE campaign_id IS NOT NULL GROUP BY ALL),
priced AS (
    SELECT * REPLACE (spend::DOUBLE AS spend),
           if(spend > 0 AND conversions > 0, (spend * 10000) / (conversions * 1e4), NULL) AS cpa
    FROM totals WHERE match_name <> '')
SELECT *, coalesce(cpa = min(cpa) OVER (PARTITION BY match_name), false) AS is_cheapest
FROM priced QUALIFY count(*) OVER (PARTITION BY match_name) > 1
