-- Every campaign with its greatest name and the objective of that name.
SELECT named.*, coalesce(campaign_objective, 'Other') AS campaign_objective
FROM (SELECT platform, campaign_id, max(campaign_name) AS campaign_name
      FROM ad_rows GROUP BY ALL) named
LEFT JOIN name_objectives USING (campaign_name)
