SELECT gbif_id, gbif_common_name FROM common_names WHERE english_name_of_language = 'English'
