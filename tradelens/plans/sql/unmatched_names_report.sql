WITH r AS (
  SELECT db_taxa_name, match_type, confidence, edit_distance,
         CASE WHEN match_type = 'NONE' THEN 'unmatched'
              WHEN match_type = 'FUZZY' AND edit_distance >= 2 THEN 'fuzzy'
              WHEN confidence IS NULL OR confidence < 80 THEN 'low_confidence' END AS reason
  FROM taxa_names)
SELECT r.db_taxa_name, r.match_type, r.confidence, r.edit_distance, r.reason,
       (SELECT count(*) FROM taxon_uses u WHERE u.db_taxa_name = r.db_taxa_name)::BIGINT AS n_uses
FROM r WHERE reason IS NOT NULL
