SELECT relation AS mart, if(relation LIKE 'agg%', 2, 1) AS built_in_run, row_count, spend
FROM relation_sizes WHERE layer = 'marts'
