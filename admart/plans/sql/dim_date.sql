SELECT strftime(ad_date, '%Y%m%d')::INT AS date_key, ad_date AS full_date,
       year(ad_date)::INT AS year, quarter(ad_date)::INT AS quarter, month(ad_date)::INT AS month,
       strftime(ad_date, '%b') AS month_name, strftime(ad_date, '%V')::INT AS week_of_year,
       day(ad_date)::INT AS day_of_month, strftime(ad_date, '%w')::INT AS day_of_week,
       strftime(ad_date, '%a') AS day_name, coalesce(isodow(ad_date) > 5, false) AS is_weekend
FROM (SELECT DISTINCT ad_date FROM ad_rows)
