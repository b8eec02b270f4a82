WITH days AS (
    SELECT platform, campaign_id, ad_date, sum(spend) AS paid, coalesce(sum(conversions), 0) AS won,
           if(ad_date - lag(ad_date) OVER (PARTITION BY platform, campaign_id
                                           ORDER BY ad_date) <= 3, NULL, ad_date) AS opening
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND spend > 0
    GROUP BY platform, campaign_id, ad_date)
SELECT platform, campaign_id, flight_start, max(ad_date) AS flight_end,
       count(*)::INT AS active_days, sum(paid)::DOUBLE AS spend, sum(won)::BIGINT AS conversions
FROM (SELECT *, max(opening) OVER (PARTITION BY platform, campaign_id
                                   ORDER BY ad_date) AS flight_start
      FROM days)
GROUP BY ALL
