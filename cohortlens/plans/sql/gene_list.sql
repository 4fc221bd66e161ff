SELECT DISTINCT gene_symbol FROM gene_lists
