WITH wasted AS (
    SELECT platform, campaign_id, ad_group_id, ad_date, sum(spend) AS paid
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND ad_group_id IS NOT NULL
    GROUP BY ALL HAVING paid > 0 AND sum(conversions) = 0),
openings AS (
    SELECT *, if(lag(ad_date) OVER days = ad_date - 1, NULL, ad_date) AS opening
    FROM wasted WINDOW days AS (PARTITION BY platform, campaign_id, ad_group_id ORDER BY ad_date))
SELECT platform, campaign_id, ad_group_id, streak_start, max(ad_date) AS streak_end,
       count(*)::INT AS streak_days, sum(paid)::DOUBLE AS spend
FROM (SELECT *, max(opening) OVER (PARTITION BY platform, campaign_id, ad_group_id
                                   ORDER BY ad_date) AS streak_start
      FROM openings)
GROUP BY ALL HAVING count(*) >= 7
