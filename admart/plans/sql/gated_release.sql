WITH sound AS (
    SELECT count(*) AS row_count, sum(spend)::DOUBLE AS spend
    FROM (SELECT spend FROM row_faults
          QUALIFY count(*) OVER (PARTITION BY platform, ad_date,
                                 campaign_id || '-' || ad_group_id) = 1
                  AND fault IS NULL)),
whole AS (
    SELECT count(*) AS row_count, sum(spend)::DOUBLE AS spend,
           (SELECT bool_and(passed) FROM check_failures) AS published
    FROM ad_rows)
SELECT 'sound' AS attempt, row_count AS input_rows, row_count > 0 AS published,
       row_count AS live_rows, spend AS live_spend
FROM sound
UNION ALL
SELECT 'all', row_count, published, if(published, row_count, (SELECT row_count FROM sound)),
       if(published, spend, (SELECT spend FROM sound))
FROM whole
