WITH d AS (SELECT DISTINCT * FROM listings)
SELECT 'price_usd' AS column_name, count(CASE WHEN NOT isnan(price_usd) THEN 1 END)::BIGINT AS n, avg(CASE WHEN NOT isnan(price_usd) THEN price_usd END) AS mean FROM d
UNION ALL SELECT 'lat', count(CASE WHEN NOT isnan(lat) THEN 1 END)::BIGINT, avg(CASE WHEN NOT isnan(lat) THEN lat END) FROM d
UNION ALL SELECT 'lon', count(CASE WHEN NOT isnan(lon) THEN 1 END)::BIGINT, avg(CASE WHEN NOT isnan(lon) THEN lon END) FROM d
UNION ALL SELECT 'score', count(CASE WHEN NOT isnan(score) THEN 1 END)::BIGINT, avg(CASE WHEN NOT isnan(score) THEN score END) FROM d
UNION ALL SELECT 'score_product', count(CASE WHEN NOT isnan(score_product) THEN 1 END)::BIGINT, avg(CASE WHEN NOT isnan(score_product) THEN score_product END) FROM d
