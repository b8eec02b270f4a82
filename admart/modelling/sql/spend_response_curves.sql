WITH days AS (
    SELECT platform, campaign_id, ad_date, sum(spend) AS paid, sum(conversions) AS won
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL
    GROUP BY ALL HAVING paid > 0 AND won > 0),
fits AS (
    SELECT platform, campaign_id, count(*)::INT AS day_count, avg(x) AS mean_x, avg(y) AS mean_y,
           if(count(DISTINCT won) > 1, covar_pop(x, y) / var_pop(x), 0) AS elasticity,
           if(count(DISTINCT won) > 1, corr(x, y) ** 2, NULL) AS r_squared
    FROM (SELECT *, ln(paid) AS x, ln(won) AS y FROM days)
    GROUP BY platform, campaign_id HAVING count(*) >= 14 AND count(DISTINCT paid) > 1)
SELECT platform, campaign_id, day_count, mean_y - elasticity * mean_x AS intercept, elasticity,
       r_squared
FROM fits
