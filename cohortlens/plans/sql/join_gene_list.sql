SELECT call_id, patient, gene_symbol FROM variant_calls WHERE gene_symbol IN (SELECT gene_symbol FROM gene_lists)
