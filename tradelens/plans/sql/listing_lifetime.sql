WITH d AS (SELECT DISTINCT ON (id) id, url, domain, price_usd, try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings),
v AS (SELECT * FROM d WHERE ts IS NOT NULL)
SELECT url, min(ts) AS first_seen, max(ts) AS last_seen, count(DISTINCT id)::BIGINT AS n_crawls,
       (max(ts)::DATE - min(ts)::DATE)::INTEGER AS days_online,
       arg_min_null(price_usd, (ts, id)) AS first_price, arg_max_null(price_usd, (ts, id)) AS last_price,
       arg_min_null(domain, (ts, id)) AS first_domain
FROM v GROUP BY url
