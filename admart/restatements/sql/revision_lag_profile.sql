WITH marked AS (
    SELECT platform, (received_at::DATE - ad_date)::INT AS lag_days, reported IS NULL AS is_late,
           row_number() OVER (PARTITION BY platform, ad_date, campaign_id, ad_group_id
                              ORDER BY received_at DESC, revision_id DESC) = 1 AS is_final
    FROM revisions
    LEFT JOIN (SELECT DISTINCT platform, ad_date, campaign_id, ad_group_id, true AS reported
               FROM ad_rows) USING (platform, ad_date, campaign_id, ad_group_id)
    WHERE usable)
SELECT *, sum(final_count) OVER (PARTITION BY platform ORDER BY lag_days)
          / sum(final_count) OVER (PARTITION BY platform) AS settled_share
FROM (SELECT platform, lag_days, count(*) AS revision_count,
             count(*) FILTER (is_late) AS late_row_count, count(*) FILTER (is_final) AS final_count
      FROM marked GROUP BY ALL)
