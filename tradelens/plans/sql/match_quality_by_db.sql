WITH t AS (SELECT DISTINCT db, db_taxa_name, match_type FROM taxonomy),
n AS (SELECT DISTINCT db, db_taxa_name FROM t)
SELECT n.db, count(*)::BIGINT AS n_names,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.db = n.db AND t.db_taxa_name = n.db_taxa_name AND t.match_type = 'EXACT'))::BIGINT AS n_exact,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.db = n.db AND t.db_taxa_name = n.db_taxa_name AND t.match_type = 'FUZZY'))::BIGINT AS n_fuzzy,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.db = n.db AND t.db_taxa_name = n.db_taxa_name AND t.match_type = 'HIGHERRANK'))::BIGINT AS n_higherrank,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM t WHERE t.db = n.db AND t.db_taxa_name = n.db_taxa_name AND t.match_type = 'NONE'))::BIGINT AS n_none,
       avg(tn.confidence) AS mean_confidence
FROM n LEFT JOIN taxa_names tn ON tn.db_taxa_name = n.db_taxa_name
GROUP BY n.db
