WITH d AS (SELECT DISTINCT ON (id) id, url, label_product, try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings),
v AS (SELECT *, ts::DATE AS day FROM d WHERE ts IS NOT NULL),
f AS (SELECT min(ts)::DATE AS day, url FROM v GROUP BY url)
SELECT day, count(DISTINCT id)::BIGINT AS n_records,
       coalesce((SELECT count(*) FROM f WHERE f.day = v.day), 0)::BIGINT AS n_new_urls,
       count(DISTINCT CASE WHEN lower(label_product) IN ('a real animal', 'an animal body part') THEN id END)::BIGINT AS n_animal
FROM v GROUP BY day
