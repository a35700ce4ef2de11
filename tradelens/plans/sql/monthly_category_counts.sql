WITH d AS (SELECT DISTINCT * FROM listings),
m AS (SELECT category, url, label,
             CAST(date_trunc('month', try_strptime(retrieved, '%Y-%m-%d %H:%M:%S')) AS DATE) AS month FROM d)
SELECT 'category_month' AS level, category, month, count(*)::BIGINT AS n_rows, count(DISTINCT url)::BIGINT AS n_urls,
       count(*) FILTER (WHERE label = 'animal product')::BIGINT AS n_animal
FROM m GROUP BY category, month
UNION ALL
SELECT 'category', category, NULL::DATE, count(*)::BIGINT, count(DISTINCT url)::BIGINT,
       count(*) FILTER (WHERE label = 'animal product')::BIGINT
FROM m GROUP BY category
UNION ALL
SELECT 'all', NULL, NULL::DATE, count(*)::BIGINT, count(DISTINCT url)::BIGINT,
       count(*) FILTER (WHERE label = 'animal product')::BIGINT
FROM m
