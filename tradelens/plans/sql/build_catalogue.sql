WITH e AS (SELECT gbif_id, gbif_common_name FROM common_names WHERE english_name_of_language = 'English'),
j AS (SELECT t.db_taxa_name AS tax_name, t.match_type, t.gbif_name, t.gbif_rank, t.kingdom, t.phylum, t."class", t."order",
             t.family, t.genus, t.species, e.gbif_common_name
      FROM taxonomy t JOIN e ON t.id_species = e.gbif_id)
SELECT u.db_taxa_name, u.db_taxa_name_clean, u.gbif_id, u.standardized_use_id, u.standardized_use_type, u.main_category,
       u.subcategory, j.match_type, j.gbif_name, j.gbif_rank, j.kingdom, j.phylum, j."class", j."order", j.family, j.genus,
       j.species, j.gbif_common_name
FROM taxon_uses u FULL OUTER JOIN j ON u.db_taxa_name = j.tax_name
