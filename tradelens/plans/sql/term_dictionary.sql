SELECT DISTINCT gbif_common_name AS term FROM common_names
WHERE english_name_of_language = 'English' AND gbif_common_name IS NOT NULL AND gbif_common_name <> ''
