SELECT gbif_id, count(DISTINCT db)::BIGINT AS n_dbs, count(DISTINCT db_taxa_name)::BIGINT AS n_raw_names,
       count(DISTINCT db_taxa_name_clean)::BIGINT AS n_clean_names,
       list_sort(list_distinct(list(match_type))) AS match_types, min(gbif_name) AS gbif_name
FROM taxonomy WHERE gbif_id IS NOT NULL GROUP BY gbif_id
