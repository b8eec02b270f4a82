SELECT * FROM check_failures WHERE relation[:3] IN ('dim', 'agg')
