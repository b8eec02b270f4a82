WITH daily AS (
    SELECT platform, ad_date, coalesce(sum(spend), 0) AS spend
    FROM ad_rows WHERE ad_date IS NOT NULL GROUP BY ALL),
calendar AS (
    SELECT platform,
           unnest(generate_series(min(ad_date), max(ad_date), INTERVAL 1 DAY))::DATE AS ad_date
    FROM daily GROUP BY platform),
days AS (
    SELECT platform, ad_date, date_trunc('month', ad_date) AS month_start,
           spend IS NOT NULL AS reported, coalesce(spend, 0) AS paid
    FROM calendar LEFT JOIN daily USING (platform, ad_date)),
months_before AS (
    SELECT platform, month_start + INTERVAL 1 MONTH AS month_start,
           sum(paid)::DOUBLE AS previous_month
    FROM days GROUP BY ALL)
SELECT platform, ad_date, reported, paid::DOUBLE AS spend,
       (sum(paid) OVER (PARTITION BY platform, month_start ORDER BY ad_date))::DOUBLE
           AS month_to_date,
       month_to_date / day(ad_date) * day(last_day(ad_date)) AS projected_month, previous_month,
       projected_month / nullif(previous_month, 0) AS pace
FROM days LEFT JOIN months_before USING (platform, month_start)
