SELECT relation, layer, if(layer = 'marts', 'table', 'view') AS stored_as, column_count, row_count,
       spend
FROM relation_sizes
UNION ALL SELECT 'raw_facebook_ads', 'raw', 'table', 13, count(*), sum(spend) FROM raw_facebook_ads
UNION ALL SELECT 'raw_google_ads', 'raw', 'table', 14, count(*), sum(cost) FROM raw_google_ads
UNION ALL SELECT 'raw_tiktok_ads', 'raw', 'table', 17, count(*), sum(cost) FROM raw_tiktok_ads
