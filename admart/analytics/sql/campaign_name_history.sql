WITH days AS (
    SELECT platform, campaign_id, ad_date, max(campaign_name) AS campaign_name, sum(spend) AS spend
    FROM ad_rows
    WHERE ad_date IS NOT NULL AND campaign_id IS NOT NULL AND campaign_name IS NOT NULL
    GROUP BY ALL),
runs AS (
    SELECT platform, campaign_id, campaign_name, run, min(ad_date) AS valid_from,
           coalesce(sum(spend), 0)::DOUBLE AS spend
    FROM (SELECT *, row_number() OVER (PARTITION BY platform, campaign_id ORDER BY ad_date)
                    - row_number() OVER (PARTITION BY platform, campaign_id, campaign_name
                                         ORDER BY ad_date) AS run
          FROM days)
    GROUP BY ALL)
SELECT platform, campaign_id, (row_number() OVER versions)::INT AS version_no, campaign_name,
       campaign_objective, valid_from, lead(valid_from) OVER versions AS valid_to, spend
FROM runs JOIN name_objectives USING (campaign_name)
WINDOW versions AS (PARTITION BY platform, campaign_id ORDER BY valid_from)
