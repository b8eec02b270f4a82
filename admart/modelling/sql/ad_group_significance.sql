WITH totals AS (
    SELECT platform, campaign_id, ad_group_id, sum(clicks) AS n, sum(conversions) AS k,
           sum(n) OVER campaign - n AS m, sum(k) OVER campaign - k AS rest
    FROM ad_rows
    WHERE campaign_id IS NOT NULL AND ad_group_id IS NOT NULL AND conversions BETWEEN 0 AND clicks
    GROUP BY platform, campaign_id, ad_group_id
    WINDOW campaign AS (PARTITION BY platform, campaign_id))
SELECT platform, campaign_id, ad_group_id, n::BIGINT AS clicks, k / n AS cvr, rest / m AS rest_cvr,
       (cvr - rest_cvr) / nullif(sqrt(p * (1 - p) * (1 / n + 1 / m)), 0) AS z_score,
       CASE WHEN z_score >= 1.96 THEN 'better' WHEN z_score <= -1.96 THEN 'worse'
            ELSE 'unclear' END AS verdict
FROM (SELECT *, (k + rest) / (n + m) AS p FROM totals WHERE n > 0 AND m > 0)
