SELECT production_data, column_name, n_rows, n_missing, n_missing / n_rows AS share FROM (
  SELECT production_data, 'id' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (id IS NULL))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'url' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (url IS NULL OR url = '' OR contains(url, 'None') OR contains(url, 'null') OR coalesce(isnan(TRY_CAST(url AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'title' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (title IS NULL OR title = '' OR contains(title, 'None') OR contains(title, 'null') OR coalesce(isnan(TRY_CAST(title AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'domain' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (domain IS NULL OR domain = '' OR contains(domain, 'None') OR contains(domain, 'null') OR coalesce(isnan(TRY_CAST(domain AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'retrieved' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (retrieved IS NULL OR retrieved = '' OR contains(retrieved, 'None') OR contains(retrieved, 'null') OR coalesce(isnan(TRY_CAST(retrieved AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'production_data' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (production_data IS NULL OR production_data = '' OR contains(production_data, 'None') OR contains(production_data, 'null') OR coalesce(isnan(TRY_CAST(production_data AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'category' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (category IS NULL OR category = '' OR contains(category, 'None') OR contains(category, 'null') OR coalesce(isnan(TRY_CAST(category AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'price_usd' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (price_usd IS NULL OR isnan(price_usd)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'seller' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (seller IS NULL OR seller = '' OR contains(seller, 'None') OR contains(seller, 'null') OR coalesce(isnan(TRY_CAST(seller AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'seller_type' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (seller_type IS NULL OR seller_type = '' OR contains(seller_type, 'None') OR contains(seller_type, 'null') OR coalesce(isnan(TRY_CAST(seller_type AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'seller_url' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (seller_url IS NULL OR seller_url = '' OR contains(seller_url, 'None') OR contains(seller_url, 'null') OR coalesce(isnan(TRY_CAST(seller_url AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'ships_to' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (ships_to IS NULL OR ships_to = '' OR contains(ships_to, 'None') OR contains(ships_to, 'null') OR coalesce(isnan(TRY_CAST(ships_to AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'location' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (location IS NULL OR location = '' OR contains(location, 'None') OR contains(location, 'null') OR coalesce(isnan(TRY_CAST(location AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'loc_name' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (loc_name IS NULL OR loc_name = '' OR contains(loc_name, 'None') OR contains(loc_name, 'null') OR coalesce(isnan(TRY_CAST(loc_name AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'country' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (country IS NULL OR country = '' OR contains(country, 'None') OR contains(country, 'null') OR coalesce(isnan(TRY_CAST(country AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'lat' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (lat IS NULL OR isnan(lat)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'lon' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (lon IS NULL OR isnan(lon)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'label' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (label IS NULL OR label = '' OR contains(label, 'None') OR contains(label, 'null') OR coalesce(isnan(TRY_CAST(label AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'label_product' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (label_product IS NULL OR label_product = '' OR contains(label_product, 'None') OR contains(label_product, 'null') OR coalesce(isnan(TRY_CAST(label_product AS DOUBLE)), false)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'score' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (score IS NULL OR isnan(score)))::BIGINT AS n_missing FROM listings GROUP BY production_data
  UNION ALL
  SELECT production_data, 'score_product' AS column_name, count(*)::BIGINT AS n_rows, count(*) FILTER (WHERE (score_product IS NULL OR isnan(score_product)))::BIGINT AS n_missing FROM listings GROUP BY production_data
)
