WITH e AS (SELECT gbif_id, gbif_common_name FROM common_names WHERE english_name_of_language = 'English'),
k AS (SELECT gbif_id, gbif_common_name, lower(trim(regexp_replace(gbif_common_name, '\s+', ' ', 'g'))) AS name_key FROM e)
SELECT name_key, count(DISTINCT gbif_id)::BIGINT AS n_species, list_sort(list(DISTINCT gbif_id)) AS species_ids,
       list_sort(list(DISTINCT gbif_common_name)) AS spellings
FROM k WHERE name_key IS NOT NULL AND name_key <> ''
GROUP BY name_key HAVING count(DISTINCT gbif_id) >= 2
