WITH gaps AS (
    SELECT 'google' AS platform, 'ctr' AS metric, date, abs(ctr - clicks / impressions) AS gap,
           1e-4 AS allowed
    FROM raw_google_ads WHERE impressions > 0
    UNION ALL
    SELECT 'google', 'avg_cpc', date, abs(avg_cpc - cost::DOUBLE / clicks), 1e-2
    FROM raw_google_ads WHERE clicks > 0
    UNION ALL
    SELECT 'facebook', 'frequency', date, abs(frequency - impressions / reach), 1e-2
    FROM raw_facebook_ads WHERE reach > 0)
SELECT platform, metric, date_trunc('month', date)::DATE AS month_start, count(*) AS compared_rows,
       count(*) FILTER (isnan(gap) OR gap > allowed) AS mismatched_rows,
       max(gap) FILTER (NOT isnan(gap)) AS max_gap
FROM gaps WHERE date IS NOT NULL AND gap IS NOT NULL GROUP BY ALL
