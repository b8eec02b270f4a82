WITH kept AS (
    SELECT platform, campaign_id, date_trunc('month', ad_date)::DATE AS month_start,
           sum(spend) AS paid, coalesce(sum(conversions), 0) AS won
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL HAVING paid > 0),
present AS (
    SELECT platform, campaign_id, month_start, won / paid AS new_yield,
           paid / sum(paid) OVER (PARTITION BY platform, month_start) AS new_share
    FROM kept),
past AS (
    SELECT platform, campaign_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
           new_yield AS old_yield, new_share AS old_share
    FROM present)
SELECT platform, month_start, sum(old_share * old_yield) AS previous_yield,
       sum(new_share * new_yield) AS current_yield,
       coalesce(sum(old_share * (new_yield - old_yield)), 0) AS rate_effect,
       coalesce(sum((new_share - old_share) * new_yield), 0) AS mix_effect,
       sum(if(old_share IS NULL, new_share * new_yield, 0)) AS launch_effect,
       -sum(if(new_share IS NULL, old_share * old_yield, 0)) AS stop_effect
FROM present FULL JOIN past USING (platform, campaign_id, month_start)
GROUP BY platform, month_start HAVING count(old_share) > 0 AND count(new_share) > 0
