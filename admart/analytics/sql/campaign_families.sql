WITH RECURSIVE uses AS (
    SELECT DISTINCT [platform, campaign_id] AS member,
           trim(regexp_replace(lower(campaign_name), '[^\p{L}\p{Nd}]+', ' ', 'g')) AS match_name
    FROM ad_rows WHERE campaign_id IS NOT NULL),
relatives AS (
    SELECT member, member AS kin FROM uses
    UNION
    SELECT relatives.member, theirs.member
    FROM relatives
    JOIN uses ours ON ours.member = relatives.kin AND ours.match_name <> ''
    JOIN uses theirs ON theirs.match_name = ours.match_name),
spends AS (
    SELECT [platform, campaign_id] AS kin, coalesce(sum(spend), 0) AS spend
    FROM ad_rows GROUP BY ALL)
SELECT member[1] AS platform, member[2] AS campaign_id, min(kin)[1] AS family_platform,
       min(kin)[2] AS family_campaign_id, count(*) AS family_size,
       count(DISTINCT kin[1])::INT AS platform_count, sum(spend)::DOUBLE AS family_spend
FROM relatives JOIN spends USING (kin) GROUP BY member
