WITH daily AS (
    SELECT platform, campaign_id, ad_date, sum(spend)::DECIMAL(30, 5) AS paid
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND spend IS NOT NULL
    GROUP BY ALL),
judged AS (
    SELECT today.*, count(*)::INT AS history_days, median(past.paid) AS usual
    FROM daily today
    JOIN daily past ON past.platform = today.platform AND past.campaign_id = today.campaign_id
                   AND today.ad_date - past.ad_date BETWEEN 1 AND 28
    GROUP BY ALL)
SELECT platform, campaign_id, ad_date, paid::DOUBLE AS spend, history_days,
       usual::DOUBLE AS usual_spend, paid / usual AS spend_ratio,
       if(paid > usual, 'spike', 'drop') AS direction
FROM judged WHERE history_days >= 14 AND usual > 0 AND (paid > 3 * usual OR 3 * paid < usual)
