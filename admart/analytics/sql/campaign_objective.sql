SELECT platform, campaign_name, campaign_objective, matching_objectives, count(*) AS row_count,
       sum(spend)::DOUBLE AS spend
FROM ad_rows JOIN name_objectives USING (campaign_name) GROUP BY ALL
