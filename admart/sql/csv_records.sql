-- Every record, judged against its feed's declared schema, with the values of the good ones.
WITH judged AS (
    SELECT *, CASE WHEN len(fields) IS DISTINCT FROM len(kinds) THEN 'bad_shape'
                   WHEN list_bool_and([field IS NULL OR CASE kinds[place]
                       WHEN 'd' THEN regexp_full_match(field, '\d{4}-\d\d-\d\d')
                                     AND field >= '0001' AND try_cast(field AS DATE) IS NOT NULL
                       WHEN 'c' THEN regexp_full_match(field, '[+-]?\d+')
                                     AND try_cast(field AS BIGINT) IS NOT NULL
                       WHEN 'm' THEN regexp_full_match(field, '[+-]?(\d+\.?\d*|\.\d+)')
                                     AND try_cast(field AS DECIMAL(18, 4)) IS NOT NULL
                       WHEN 'r' THEN regexp_full_match(lower(field),
                                         '[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|nan|inf|infinity)')
                       ELSE true END FOR field, place IN fields]) THEN 'loaded'
                   ELSE 'bad_value' END AS status,
           CASE WHEN status = 'loaded' THEN fields END AS good
    FROM csv_lines JOIN feed_headers USING (platform)
    WHERE line_no > 1)
SELECT file_id, line_no, platform, status, good[1]::DATE AS ad_date, good[2] AS campaign_id,
       good[3] AS campaign_name, good[4] AS ad_group_id, good[5] AS ad_group_name,
       good[6]::BIGINT AS impressions, good[7]::BIGINT AS clicks, good[8]::DECIMAL(18, 4) AS spend,
       good[9]::BIGINT AS conversions,
       if(platform = 'google', good[10], NULL)::DECIMAL(18, 4) AS conversion_value,
       bool_and(status = 'loaded') OVER (PARTITION BY file_id) AS file_is_sound
FROM judged
