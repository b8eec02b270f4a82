SELECT * EXCLUDE (relation) FROM check_failures WHERE relation = 'fct_ad_performance'
