SELECT campaign_objective, impressions, clicks, spend, conversions, conversion_value, ctr, cpa,
       roas, spend_share AS spend_pct_of_total
FROM rollup_rows WHERE grain = 'objective'
