SELECT platform, ad_date, campaign_id, ad_group_id, count(*) AS row_count,
       count(DISTINCT whole_row) AS version_count, (sum(spend) - max(spend))::DOUBLE AS excess_spend
FROM ad_rows whole_row
GROUP BY ALL HAVING count(*) > 1
