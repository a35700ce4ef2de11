WITH c AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY url ORDER BY try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') DESC NULLS LAST, id DESC) AS r FROM listings) WHERE r = 1)
SELECT floor(lat)::INTEGER AS lat_cell, floor(lon)::INTEGER AS lon_cell, count(*)::BIGINT AS n_adverts,
       count(*) FILTER (WHERE label = 'animal product')::BIGINT AS n_animal, count(DISTINCT seller)::BIGINT AS n_sellers
FROM c WHERE lat IS NOT NULL AND lon IS NOT NULL AND NOT isnan(lat) AND NOT isnan(lon)
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 AND NOT (lat = 0.0 AND lon = 0.0)
GROUP BY 1, 2
