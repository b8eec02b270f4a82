WITH running AS (
    SELECT DISTINCT platform, campaign_id, ad_date,
           date_trunc('month', ad_date)::DATE AS month_start,
           sum(spend) OVER (PARTITION BY platform, campaign_id, month_start
                            ORDER BY ad_date) AS so_far
    FROM ad_rows WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND spend IS NOT NULL)
SELECT platform, campaign_id, month_start, threshold::BIGINT AS threshold, ad_date AS reached_on,
       so_far::DOUBLE AS month_to_date
FROM (SELECT *, unnest([1000, 10000, 100000]) AS threshold FROM running)
WHERE so_far >= threshold
QUALIFY row_number() OVER (PARTITION BY platform, campaign_id, month_start, threshold
                           ORDER BY ad_date) = 1
