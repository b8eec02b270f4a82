SELECT week_start, is_weekend, platform_category, campaign_objective, impressions, clicks, spend,
       conversions, conversion_value, ctr, cpc, cpm, cvr, cpa, roas
FROM rollup_rows WHERE grain = 'week' AND week_start IS NOT NULL
