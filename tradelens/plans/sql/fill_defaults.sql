SELECT id,
       coalesce(seller, 'unknown') AS seller,
       coalesce(category, 'unknown') AS category,
       coalesce(country, 'unknown') AS country,
       CASE WHEN price_usd IS NULL OR isnan(price_usd) THEN -1.0 ELSE price_usd END AS price_usd,
       CASE WHEN score IS NULL OR isnan(score) THEN 0.0 ELSE score END AS score
FROM listings
