SELECT platform, ad_date, row_count, impressions, clicks, spend, conversions, conversion_value, ctr,
       cpa, roas, spend_share AS spend_pct_of_day
FROM rollup_rows WHERE grain = 'platform_day' AND ad_date IS NOT NULL
