SELECT relation, layer, if(layer = 'marts', 'table', 'view') AS stored_as, row_count, spend
FROM relation_sizes
