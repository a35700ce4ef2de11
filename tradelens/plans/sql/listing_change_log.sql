WITH d AS (SELECT DISTINCT * FROM listings),
o AS (SELECT *,
             lag(id) OVER w AS p_id, lag(title) OVER w AS p_title, lag(domain) OVER w AS p_domain,
             lag(production_data) OVER w AS p_production_data, lag(category) OVER w AS p_category,
             lag(price_usd) OVER w AS p_price_usd, lag(seller) OVER w AS p_seller,
             lag(seller_type) OVER w AS p_seller_type, lag(seller_url) OVER w AS p_seller_url,
             lag(ships_to) OVER w AS p_ships_to, lag(location) OVER w AS p_location,
             lag(loc_name) OVER w AS p_loc_name, lag(country) OVER w AS p_country, lag(lat) OVER w AS p_lat,
             lag(lon) OVER w AS p_lon, lag(label) OVER w AS p_label, lag(label_product) OVER w AS p_label_product,
             lag(score) OVER w AS p_score, lag(score_product) OVER w AS p_score_product
      FROM d
      WINDOW w AS (PARTITION BY url ORDER BY try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') ASC NULLS FIRST, id))
SELECT url, id, p_id AS prev_id,
       list_filter([
         CASE WHEN title IS DISTINCT FROM p_title THEN 'title' END,
         CASE WHEN domain IS DISTINCT FROM p_domain THEN 'domain' END,
         CASE WHEN production_data IS DISTINCT FROM p_production_data THEN 'production_data' END,
         CASE WHEN category IS DISTINCT FROM p_category THEN 'category' END,
         CASE WHEN price_usd IS DISTINCT FROM p_price_usd THEN 'price_usd' END,
         CASE WHEN seller IS DISTINCT FROM p_seller THEN 'seller' END,
         CASE WHEN seller_type IS DISTINCT FROM p_seller_type THEN 'seller_type' END,
         CASE WHEN seller_url IS DISTINCT FROM p_seller_url THEN 'seller_url' END,
         CASE WHEN ships_to IS DISTINCT FROM p_ships_to THEN 'ships_to' END,
         CASE WHEN location IS DISTINCT FROM p_location THEN 'location' END,
         CASE WHEN loc_name IS DISTINCT FROM p_loc_name THEN 'loc_name' END,
         CASE WHEN country IS DISTINCT FROM p_country THEN 'country' END,
         CASE WHEN lat IS DISTINCT FROM p_lat THEN 'lat' END,
         CASE WHEN lon IS DISTINCT FROM p_lon THEN 'lon' END,
         CASE WHEN label IS DISTINCT FROM p_label THEN 'label' END,
         CASE WHEN label_product IS DISTINCT FROM p_label_product THEN 'label_product' END,
         CASE WHEN score IS DISTINCT FROM p_score THEN 'score' END,
         CASE WHEN score_product IS DISTINCT FROM p_score_product THEN 'score_product' END], lambda x: x IS NOT NULL) AS changed,
       price_usd - p_price_usd AS price_delta
FROM o WHERE p_id IS NOT NULL
