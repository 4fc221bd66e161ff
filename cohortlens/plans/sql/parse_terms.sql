SELECT record_id, patient, list_sort(list_distinct(list_filter(list_transform(string_split(hpo_terms, ';'), lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> ''))) AS terms, CAST(coalesce(len(list_sort(list_distinct(list_filter(list_transform(string_split(hpo_terms, ';'), lambda x: upper(regexp_replace(x, '^\s+|\s+$', '', 'g'))), lambda x: x <> '')))), 0) AS INTEGER) AS n_terms FROM phenotype_records
