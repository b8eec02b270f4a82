-- Every name in use, with the objective that its keywords give it.
SELECT campaign_name,
       CASE WHEN converts THEN 'Conversion' WHEN engages THEN 'Engagement'
            WHEN informs THEN 'Awareness' WHEN attracts THEN 'Traffic'
            ELSE 'Other' END AS campaign_objective,
       converts::INT + engages::INT + informs::INT + attracts::INT AS matching_objectives
FROM (
    SELECT campaign_name, lower(campaign_name) AS lowered,
           regexp_matches(lowered, 'retarget|remarket|conversion|shopping') AS converts,
           regexp_matches(lowered, 'video|influencer|collab') AS engages,
           regexp_matches(lowered, 'aware|brand') AS informs,
           regexp_matches(lowered, 'traffic|search|generic|drive') AS attracts
    FROM (SELECT DISTINCT campaign_name FROM ad_rows WHERE campaign_name IS NOT NULL))
