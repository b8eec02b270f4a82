WITH contenders AS (
    SELECT date_trunc('month', date)::DATE AS month_start, campaign_id, sum(cost)::DOUBLE AS spend,
           sum(conversion_value)::DOUBLE AS revenue,
           (sum(conversion_value) * 10000) / (sum(cost) * 10000) AS roas
    FROM raw_google_ads WHERE date IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL HAVING sum(cost) >= 100 AND count(conversion_value) > 0)
SELECT month_start, side, place::INT AS place, campaign_id, spend, revenue, roas
FROM (SELECT *, 'best' AS side, row_number() OVER (
                 PARTITION BY month_start ORDER BY roas DESC, spend DESC, campaign_id) AS place
      FROM contenders
      UNION ALL
      SELECT *, 'worst', row_number() OVER (
                 PARTITION BY month_start ORDER BY roas, spend DESC, campaign_id)
      FROM contenders)
WHERE place <= 10
