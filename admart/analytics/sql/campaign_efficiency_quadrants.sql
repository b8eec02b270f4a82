WITH totals AS (
    SELECT platform, campaign_id, sum(impressions) AS shown, sum(clicks) AS clicked,
           (sum(spend) * 10000)::HUGEINT AS paid, sum(conversions) AS won
    FROM ad_rows
    WHERE campaign_id IS NOT NULL AND impressions IS NOT NULL AND clicks IS NOT NULL
      AND spend IS NOT NULL AND conversions IS NOT NULL
    GROUP BY ALL HAVING shown > 0 AND paid > 0 AND won > 0),
platforms AS (
    SELECT platform, sum(shown) AS all_shown, sum(clicked) AS all_clicked, sum(paid) AS all_paid,
           sum(won) AS all_won
    FROM totals GROUP BY platform)
SELECT platform, campaign_id, paid / 10000 AS spend, clicked / shown AS ctr,
       paid / won / 10000 AS cpa, all_clicked / all_shown AS platform_ctr,
       all_paid / all_won / 10000 AS platform_cpa,
       if(paid * all_won <= all_paid * won,
          if(clicked * all_shown >= all_clicked * shown, 'strong', 'cheap'),
          if(clicked * all_shown >= all_clicked * shown, 'clicked', 'weak')) AS quadrant
FROM totals JOIN platforms USING (platform)
