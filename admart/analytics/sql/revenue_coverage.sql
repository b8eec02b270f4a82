SELECT *, tracked_spend / nullif(spend, 0) AS coverage,
       revenue / nullif(tracked_spend, 0) AS tracked_roas,
       revenue / nullif(spend, 0) AS blended_roas
FROM (SELECT campaign_objective, date_trunc('month', ad_date)::DATE AS month_start,
             sum(spend)::DOUBLE AS spend,
             (sum(spend) FILTER (conversion_value IS NOT NULL))::DOUBLE AS tracked_spend,
             sum(conversion_value)::DOUBLE AS revenue
      FROM fact_rows WHERE ad_date IS NOT NULL GROUP BY ALL)
