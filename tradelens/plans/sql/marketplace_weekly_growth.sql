WITH v AS (SELECT domain, url, try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') AS ts FROM listings
           WHERE try_strptime(retrieved, '%Y-%m-%d %H:%M:%S') IS NOT NULL),
f AS (SELECT url, CAST(date_trunc('week', min(ts)) AS DATE) AS first_week FROM v GROUP BY url),
w AS (SELECT domain, CAST(date_trunc('week', ts) AS DATE) AS week, url FROM v),
c AS (SELECT w.domain, w.week, count(DISTINCT w.url) AS n_urls,
             count(DISTINCT CASE WHEN f.first_week = w.week THEN w.url END) AS n_new_urls
      FROM w JOIN f USING (url) GROUP BY ALL)
SELECT c.domain, c.week, c.n_urls::BIGINT AS n_urls, c.n_new_urls::BIGINT AS n_new_urls,
       coalesce(p.n_urls, 0)::BIGINT AS prev_urls, (c.n_urls - coalesce(p.n_urls, 0))::BIGINT AS change
FROM c LEFT JOIN c AS p ON p.domain = c.domain AND p.week = c.week - 7
