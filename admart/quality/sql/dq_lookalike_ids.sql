SELECT *, count(*) OVER (PARTITION BY platform, plain_id) AS spellings
FROM (SELECT platform, ltrim(trim(lower(campaign_id), e' \t\r\n'), '0') AS plain_id, campaign_id,
             count(*) AS row_count, sum(spend)::DOUBLE AS spend, min(ad_date) AS first_date,
             max(ad_date) AS last_date
      FROM ad_rows WHERE campaign_id IS NOT NULL GROUP BY ALL)
QUALIFY spellings > 1
