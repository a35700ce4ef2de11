WITH t AS (SELECT DISTINCT * FROM taxonomy),
p AS (SELECT 'phylum' AS rank, phylum AS name, kingdom AS parent, t.* FROM t
      UNION ALL BY NAME SELECT 'class' AS rank, class AS name, phylum AS parent, t.* FROM t
      UNION ALL BY NAME SELECT 'order' AS rank, "order" AS name, class AS parent, t.* FROM t
      UNION ALL BY NAME SELECT 'family' AS rank, family AS name, "order" AS parent, t.* FROM t
      UNION ALL BY NAME SELECT 'genus' AS rank, genus AS name, family AS parent, t.* FROM t
      UNION ALL BY NAME SELECT 'species' AS rank, species AS name, genus AS parent, t.* FROM t)
SELECT rank, name, list_sort(list(DISTINCT parent)) AS parents, count(*)::BIGINT AS n_rows
FROM p WHERE name IS NOT NULL AND parent IS NOT NULL
GROUP BY rank, name HAVING count(DISTINCT parent) >= 2
