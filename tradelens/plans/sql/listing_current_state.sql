SELECT url, id, title, domain, retrieved, production_data, category, price_usd, seller, seller_type, seller_url,
       ships_to, location, loc_name, country, lat, lon, label, label_product, score, score_product
FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, id DESC) AS r
      FROM listings) WHERE r = 1
