WITH days AS (
    SELECT DISTINCT platform, campaign_id, ad_group_id, ad_date FROM ad_rows
    WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_group_id IS NOT NULL),
gaps AS (
    SELECT platform, campaign_id, ad_group_id, ad_date + 1 AS gap_start,
           lead(ad_date) OVER (PARTITION BY platform, campaign_id, ad_group_id
                               ORDER BY ad_date) - 1 AS gap_end
    FROM days QUALIFY gap_end >= gap_start)
SELECT gaps.*, (gap_end - gap_start + 1)::INT AS missing_days,
       (gap_end - gap_start + 1 - count(ad_date))::INT AS outage_days
FROM gaps
LEFT JOIN (SELECT DISTINCT platform, ad_date FROM days) heard
       ON heard.platform = gaps.platform AND ad_date BETWEEN gap_start AND gap_end
GROUP BY gaps.platform, campaign_id, ad_group_id, gap_start, gap_end
