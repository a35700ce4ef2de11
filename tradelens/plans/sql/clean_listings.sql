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
SELECT * FROM clean
