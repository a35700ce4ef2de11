WITH names AS (SELECT DISTINCT db_taxa_name_clean AS source_name FROM taxonomy WHERE match_type IN ('NONE', 'HIGHERRANK')),
species AS (SELECT DISTINCT gbif_id, gbif_name FROM taxonomy
            WHERE gbif_rank IN ('SPECIES', 'SUBSPECIES') AND gbif_id IS NOT NULL AND gbif_name IS NOT NULL),
pairs AS (SELECT source_name, gbif_id, gbif_name, levenshtein(source_name, lower(gbif_name)) AS distance
          FROM names JOIN species ON abs(length(source_name) - length(gbif_name)) <= 2),
nearest AS (SELECT * FROM pairs WHERE distance <= 2 QUALIFY distance = min(distance) OVER (PARTITION BY source_name))
SELECT source_name, gbif_id, gbif_name, distance::INTEGER AS distance FROM names LEFT JOIN nearest USING (source_name)
