WITH u AS (SELECT DISTINCT * FROM taxon_uses)
SELECT main_category, standardized_use_type,
       count(DISTINCT db_taxa_name)::BIGINT AS n_names,
       count(DISTINCT gbif_id)::BIGINT AS n_species,
       count(DISTINCT db)::BIGINT AS n_dbs,
       count(DISTINCT CASE WHEN gbif_id IS NULL THEN db_taxa_name END)::BIGINT AS n_unmatched,
       list_sort(list_distinct(list(subcategory))) AS subcategories
FROM u GROUP BY main_category, standardized_use_type
