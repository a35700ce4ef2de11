WITH d AS (SELECT DISTINCT * FROM listings),
m AS (SELECT avg(CASE WHEN NOT isnan(price_usd) THEN price_usd END) AS price_usd,
             avg(CASE WHEN NOT isnan(lat) THEN lat END) AS lat,
             avg(CASE WHEN NOT isnan(lon) THEN lon END) AS lon,
             avg(CASE WHEN NOT isnan(score) THEN score END) AS score,
             avg(CASE WHEN NOT isnan(score_product) THEN score_product END) AS score_product FROM d),
clean AS (
  SELECT d.id, d.url, d.title, d.domain, d.retrieved, d.production_data, d.category,
         CASE WHEN d.price_usd IS NULL OR isnan(d.price_usd) THEN coalesce(m.price_usd, d.price_usd) ELSE d.price_usd END AS price_usd,
         d.seller, d.seller_type, d.seller_url, d.ships_to, d.location, d.loc_name, d.country,
         CASE WHEN d.lat IS NULL OR isnan(d.lat) THEN coalesce(m.lat, d.lat) ELSE d.lat END AS lat,
         CASE WHEN d.lon IS NULL OR isnan(d.lon) THEN coalesce(m.lon, d.lon) ELSE d.lon END AS lon,
         d.label, d.label_product,
         CASE WHEN d.score IS NULL OR isnan(d.score) THEN coalesce(m.score, d.score) ELSE d.score END AS score,
         CASE WHEN d.score_product IS NULL OR isnan(d.score_product) THEN coalesce(m.score_product, d.score_product) ELSE d.score_product END AS score_product
  FROM d CROSS JOIN m
  WHERE d.label_product IN ('a real animal', 'an animal body part'))

SELECT 'id' AS column_name, count(*) FILTER (WHERE (id IS NULL))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'url' AS column_name, count(*) FILTER (WHERE (url IS NULL OR url = '' OR contains(url, 'None') OR contains(url, 'null') OR coalesce(isnan(TRY_CAST(url AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'title' AS column_name, count(*) FILTER (WHERE (title IS NULL OR title = '' OR contains(title, 'None') OR contains(title, 'null') OR coalesce(isnan(TRY_CAST(title AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'domain' AS column_name, count(*) FILTER (WHERE (domain IS NULL OR domain = '' OR contains(domain, 'None') OR contains(domain, 'null') OR coalesce(isnan(TRY_CAST(domain AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'retrieved' AS column_name, count(*) FILTER (WHERE (retrieved IS NULL OR retrieved = '' OR contains(retrieved, 'None') OR contains(retrieved, 'null') OR coalesce(isnan(TRY_CAST(retrieved AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'production_data' AS column_name, count(*) FILTER (WHERE (production_data IS NULL OR production_data = '' OR contains(production_data, 'None') OR contains(production_data, 'null') OR coalesce(isnan(TRY_CAST(production_data AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'category' AS column_name, count(*) FILTER (WHERE (category IS NULL OR category = '' OR contains(category, 'None') OR contains(category, 'null') OR coalesce(isnan(TRY_CAST(category AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'price_usd' AS column_name, count(*) FILTER (WHERE (price_usd IS NULL OR isnan(price_usd)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'seller' AS column_name, count(*) FILTER (WHERE (seller IS NULL OR seller = '' OR contains(seller, 'None') OR contains(seller, 'null') OR coalesce(isnan(TRY_CAST(seller AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'seller_type' AS column_name, count(*) FILTER (WHERE (seller_type IS NULL OR seller_type = '' OR contains(seller_type, 'None') OR contains(seller_type, 'null') OR coalesce(isnan(TRY_CAST(seller_type AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'seller_url' AS column_name, count(*) FILTER (WHERE (seller_url IS NULL OR seller_url = '' OR contains(seller_url, 'None') OR contains(seller_url, 'null') OR coalesce(isnan(TRY_CAST(seller_url AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'ships_to' AS column_name, count(*) FILTER (WHERE (ships_to IS NULL OR ships_to = '' OR contains(ships_to, 'None') OR contains(ships_to, 'null') OR coalesce(isnan(TRY_CAST(ships_to AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'location' AS column_name, count(*) FILTER (WHERE (location IS NULL OR location = '' OR contains(location, 'None') OR contains(location, 'null') OR coalesce(isnan(TRY_CAST(location AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'loc_name' AS column_name, count(*) FILTER (WHERE (loc_name IS NULL OR loc_name = '' OR contains(loc_name, 'None') OR contains(loc_name, 'null') OR coalesce(isnan(TRY_CAST(loc_name AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'country' AS column_name, count(*) FILTER (WHERE (country IS NULL OR country = '' OR contains(country, 'None') OR contains(country, 'null') OR coalesce(isnan(TRY_CAST(country AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'lat' AS column_name, count(*) FILTER (WHERE (lat IS NULL OR isnan(lat)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'lon' AS column_name, count(*) FILTER (WHERE (lon IS NULL OR isnan(lon)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'label' AS column_name, count(*) FILTER (WHERE (label IS NULL OR label = '' OR contains(label, 'None') OR contains(label, 'null') OR coalesce(isnan(TRY_CAST(label AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'label_product' AS column_name, count(*) FILTER (WHERE (label_product IS NULL OR label_product = '' OR contains(label_product, 'None') OR contains(label_product, 'null') OR coalesce(isnan(TRY_CAST(label_product AS DOUBLE)), false)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'score' AS column_name, count(*) FILTER (WHERE (score IS NULL OR isnan(score)))::BIGINT AS missing FROM clean
UNION ALL
SELECT 'score_product' AS column_name, count(*) FILTER (WHERE (score_product IS NULL OR isnan(score_product)))::BIGINT AS missing FROM clean
